-- Each board slice's unbroken run of good pages.
-- uses: board_attempts
WITH pages AS (
    SELECT run_date, crawl_id, category_tag, page_no, arg_min(results, attempt_no) AS results
    FROM board_attempts
    WHERE results IS NOT NULL AND page_no BETWEEN 1 AND 100
    GROUP BY ALL
)
SELECT * FROM pages
QUALIFY page_no = row_number() OVER (PARTITION BY run_date, crawl_id, category_tag ORDER BY page_no)
