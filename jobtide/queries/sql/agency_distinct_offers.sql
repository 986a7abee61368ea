-- Each agency offer once, with its id and its days.
-- uses: agency_lines
SELECT * EXCLUDE (line_id, run_date), min(line_id) AS offer_id, list(DISTINCT run_date) AS days
FROM agency_lines
GROUP BY ALL
