-- The agency's run dates with their numbers of lines.
SELECT run_date, count(*) AS raw_rows FROM agency_offers GROUP BY ALL
