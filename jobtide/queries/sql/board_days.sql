-- The board's run dates with their numbers of lines.
SELECT run_date, count(*) AS raw_rows FROM board_offers GROUP BY ALL
