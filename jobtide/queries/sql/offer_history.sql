-- The stored register of offers, after merging the files in the order in which they landed.
-- uses: offer_presence, feed_days
SELECT feed, offer_id, min(run_date) AS first_seen, max(run_date) AS last_seen, count(*)::INT AS days_seen,
       bool_or(day_after IS NULL) AS is_online
FROM offer_presence NATURAL JOIN feed_days
GROUP BY ALL
