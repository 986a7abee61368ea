-- Whether each agency slice was collected in full, cut off by the cap or lost.
-- uses: agency_attempts, agency_kept_pages
WITH asked AS (
    SELECT run_date, crawl_id, code_contrat, code_rome, list(page_no) FILTER (http_status = 204) AS end_pages
    FROM agency_attempts
    GROUP BY ALL
), kept AS (
    SELECT run_date, crawl_id, code_contrat, code_rome,
           count(*) AS pages, sum(len(results)) AS total, arg_max(len(results), page_no) AS last_page
    FROM agency_kept_pages
    GROUP BY ALL
)
SELECT run_date, crawl_id, code_contrat, code_rome,
       coalesce(pages, 0)::INT AS pages_kept, coalesce(total, 0)::BIGINT AS offers,
       CASE WHEN pages = 21 AND last_page >= 150 THEN 'truncated'
            WHEN last_page < 150 OR list_contains(end_pages, pages_kept + 1) THEN 'complete'
            ELSE 'failed' END AS outcome
FROM asked NATURAL LEFT JOIN kept
