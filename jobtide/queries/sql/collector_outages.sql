-- Each feed's runs of failures that follow each other within five minutes.
-- uses: collector_requests
WITH failures AS (
    SELECT *, count(*) OVER (
        PARTITION BY feed ORDER BY fetched_at
        RANGE BETWEEN INTERVAL 300 SECOND PRECEDING AND CURRENT ROW EXCLUDE GROUP
    ) = 0 AS starts_outage
    FROM collector_requests
    WHERE http_status IS NULL OR http_status = 429 OR http_status >= 500
), placed AS (
    SELECT *, max(fetched_at) FILTER (starts_outage) OVER (PARTITION BY feed ORDER BY fetched_at) AS started_at
    FROM failures
)
SELECT feed, started_at, max(fetched_at) AS ended_at, count(*) AS failures, count(DISTINCT crawl_id) AS crawls
FROM placed
GROUP BY ALL
