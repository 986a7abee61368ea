-- Each feed's run dates, with their neighbours.
SELECT feed, run_date, row_number() OVER runs AS day_no,
       lag(run_date) OVER runs AS day_before, lead(run_date) OVER runs AS day_after
FROM (SELECT 'agency' AS feed, run_date FROM agency_offers UNION SELECT 'board', run_date FROM board_offers)
WINDOW runs AS (PARTITION BY feed ORDER BY run_date)
