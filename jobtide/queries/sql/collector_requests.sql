-- Both feeds' distinct responses.
SELECT 'agency' AS feed, crawl_id, fetched_at, http_status FROM (SELECT DISTINCT * FROM agency_responses)
UNION ALL
SELECT 'board', crawl_id, fetched_at, http_status FROM (SELECT DISTINCT * FROM board_responses)
