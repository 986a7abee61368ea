-- When each day's files landed, and how many offers only the late ones brought.
-- uses: agency_lines, board_recoded
WITH lines AS (
    SELECT 'agency' AS feed, line_id, run_date, file_id, landed_at FROM agency_offers
    UNION ALL SELECT 'board', line_id, run_date, file_id, landed_at FROM board_offers
), offers AS (
    SELECT * EXCLUDE (line_id, file_id, landed_at), min(landed_at) AS first_landed_at
    FROM agency_lines NATURAL JOIN lines WHERE feed = 'agency' GROUP BY ALL
    UNION ALL BY NAME
    SELECT * EXCLUDE (line_id, file_id, landed_at), min(landed_at) AS first_landed_at
    FROM board_recoded NATURAL JOIN lines WHERE feed = 'board' AND has_sector AND has_contract GROUP BY ALL
), files AS (
    SELECT feed, run_date, count(DISTINCT file_id) AS files,
           count(DISTINCT file_id) FILTER (landed_at::DATE > run_date) AS late_files,
           max(landed_at) AS complete_at
    FROM lines GROUP BY ALL
)
SELECT files.*, count(first_landed_at) AS nombre_offres,
       count(*) FILTER (first_landed_at::DATE > run_date) AS late_offers
FROM files LEFT JOIN offers USING (feed, run_date)
GROUP BY ALL
