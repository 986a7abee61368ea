-- Whether each board category was collected in full, capped, lost or never asked for.
-- uses: board_attempts, board_kept_pages, newest_entries
WITH expected AS (
    SELECT *, unnest((
        SELECT list(DISTINCT code) FROM newest_entries WHERE dimension = 'categorie' AND code IS NOT NULL
    )) AS category_tag
    FROM (SELECT DISTINCT run_date, crawl_id FROM board_responses)
), asked AS (
    SELECT run_date, crawl_id, category_tag, count(*) FILTER (results IS NULL) AS bad,
           list(page_no) FILTER (http_status = 204) AS end_pages
    FROM board_attempts
    GROUP BY ALL
), kept AS (
    SELECT run_date, crawl_id, category_tag,
           count(*) AS pages, sum(len(results)) AS total, arg_max(len(results), page_no) AS last_page
    FROM board_kept_pages
    GROUP BY ALL
)
SELECT run_date, crawl_id, category_tag, coalesce(pages, 0)::INT AS pages_kept,
       coalesce(total, 0)::BIGINT AS offers, coalesce(bad, 0) AS bad_attempts,
       CASE WHEN bad IS NULL THEN 'missing'
            WHEN pages = 100 AND last_page >= 50 THEN 'truncated'
            WHEN last_page < 50 OR list_contains(end_pages, pages_kept + 1) THEN 'complete'
            ELSE 'failed' END AS outcome
FROM (SELECT * FROM asked NATURAL LEFT JOIN kept) NATURAL FULL JOIN expected
