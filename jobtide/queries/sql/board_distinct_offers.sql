-- Each board offer once, with its id and its days.
-- uses: board_recoded
SELECT * EXCLUDE (line_id, run_date), min(line_id) AS offer_id, list(DISTINCT run_date) AS days
FROM board_recoded
WHERE has_sector AND has_contract
GROUP BY ALL
