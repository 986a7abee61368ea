-- The board's archived and stored rows per day, without and with each crawl's last slice.
-- uses: board_kept_pages, board_daily_run
WITH crawls AS (
    SELECT run_date, crawl_id, max(category_tag) AS late_tag FROM board_responses GROUP BY ALL
), extracted AS (
    SELECT run_date,
           coalesce(sum(len(results)) FILTER (category_tag < late_tag), 0)::BIGINT AS on_time,
           coalesce(sum(len(results)), 0)::BIGINT AS in_all
    FROM crawls LEFT JOIN board_kept_pages USING (run_date, crawl_id)
    GROUP BY ALL
)
SELECT run_date, on_time AS first_archived_rows, in_all AS raw_rows, in_all AS archived_rows,
       coalesce(loaded, 0) AS loaded_rows
FROM extracted LEFT JOIN (SELECT run_date, count(*) AS loaded FROM board_daily_run GROUP BY ALL) USING (run_date)
