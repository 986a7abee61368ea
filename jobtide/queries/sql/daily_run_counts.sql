-- The raw and the loaded rows that the daily run stores for each feed and day.
-- uses: agency_extract, agency_daily_run, board_extract, board_daily_run
SELECT feed, run_date, count(*) FILTER (stage = 'raw') AS raw_rows, count(*) FILTER (stage = 'loaded') AS loaded_rows
FROM (
    SELECT 'agency' AS feed, run_date, 'landed' AS stage FROM agency_responses
    UNION ALL SELECT 'agency', run_date, 'raw' FROM agency_extract
    UNION ALL SELECT 'agency', run_date, 'loaded' FROM agency_daily_run
    UNION ALL SELECT 'board', run_date, 'landed' FROM board_responses
    UNION ALL SELECT 'board', run_date, 'raw' FROM board_extract
    UNION ALL SELECT 'board', run_date, 'loaded' FROM board_daily_run
)
GROUP BY ALL
