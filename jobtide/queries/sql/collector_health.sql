-- Each feed's responses by kind of status, per quarter of an hour.
-- uses: collector_requests
SELECT feed, time_bucket(INTERVAL 15 MINUTE, fetched_at) AS window_start, count(*) AS responses,
       count(*) FILTER (http_status IN (200, 206)) AS answered,
       count(*) FILTER (http_status = 204) AS no_content,
       count(*) FILTER (http_status BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (http_status BETWEEN 500 AND 599) AS server_errors,
       count(*) FILTER (http_status IS NULL) AS timeouts
FROM collector_requests
GROUP BY ALL
