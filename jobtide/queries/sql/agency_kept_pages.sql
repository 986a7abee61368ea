-- Each agency slice's unbroken run of good pages.
-- uses: agency_attempts
WITH pages AS (
    SELECT run_date, crawl_id, code_contrat, code_rome, page_no, arg_min(results, attempt_no) AS results
    FROM agency_attempts
    WHERE results IS NOT NULL AND page_no BETWEEN 1 AND 21
    GROUP BY ALL
)
SELECT * FROM pages
QUALIFY page_no = row_number() OVER (PARTITION BY run_date, crawl_id, code_contrat, code_rome ORDER BY page_no)
