-- Each snapshot against the one before: offers new, kept, returned and withdrawn.
-- uses: offer_presence, feed_days
WITH states AS (
    SELECT feed, run_date, list_contains(days, run_date) AS today, list_min(days) = run_date AS first_time,
           coalesce(list_contains(days, day_before), false) AS last_time
    FROM feed_days
    LEFT JOIN (SELECT feed, offer_id, list(run_date) AS days FROM offer_presence GROUP BY ALL) USING (feed)
)
SELECT feed, run_date,
       count(*) FILTER (today) AS online_offers,
       count(*) FILTER (first_time) AS new_offers,
       count(*) FILTER (today AND last_time) AS kept_offers,
       count(*) FILTER (today AND NOT last_time AND NOT first_time) AS returned_offers,
       count(*) FILTER (last_time AND NOT today) AS withdrawn_offers
FROM states
GROUP BY ALL
