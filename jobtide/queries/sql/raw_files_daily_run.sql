-- The offers that each feed publishes per day from its punctual files, and from all.
-- uses: feed_days, agency_load, board_load, agency_load_on_time, board_load_on_time
SELECT feed, run_date,
       count(*) FILTER (run = 'first') AS on_time_rows,
       count(*) FILTER (run = 'final') AS loaded_rows,
       count(*) FILTER (run = 'final' AND description IS NULL) AS null_descriptions,
       coalesce(sum(length(description)), 0)::BIGINT AS description_chars
FROM (
    SELECT 'agency' AS feed, run_date, 'final' AS run, description_ AS description FROM agency_load
    UNION ALL SELECT 'board', run_date, 'final', description FROM board_load
    UNION ALL SELECT 'agency', run_date, 'first', NULL FROM agency_load_on_time
    UNION ALL SELECT 'board', run_date, 'first', NULL FROM board_load_on_time
    UNION ALL SELECT feed, run_date, NULL, NULL FROM feed_days
)
GROUP BY ALL
