-- The periods in which each offer was online, from which any past day can be rebuilt.
-- uses: offer_presence, feed_days
WITH visits AS (
    SELECT *, day_no - row_number() OVER (PARTITION BY feed, offer_id ORDER BY run_date) AS spell
    FROM offer_presence NATURAL JOIN feed_days
)
SELECT feed, offer_id, min(run_date) AS valid_from, last(day_after ORDER BY run_date) AS valid_to,
       count(*)::INT AS days_seen
FROM visits
GROUP BY feed, offer_id, spell
