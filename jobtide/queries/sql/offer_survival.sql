-- How long agency offers stay online, by contract type.
-- uses: agency_distinct_offers, feed_days
WITH lives AS (
    SELECT type_contrat, day_after IS NOT NULL AS was_withdrawn,
           (coalesce(day_after, run_date) - list_min(days))::INT AS duration
    FROM agency_distinct_offers JOIN feed_days ON feed = 'agency' AND run_date = list_max(days)
    WHERE type_contrat IS NOT NULL AND list_min(days) > (SELECT min(run_date) FROM agency_offers)
), steps AS (
    SELECT type_contrat, duration_days, count(*) AS at_risk,
           count(*) FILTER (was_withdrawn AND duration = duration_days) AS withdrawn
    FROM (SELECT DISTINCT type_contrat, duration AS duration_days FROM lives WHERE was_withdrawn)
    JOIN lives USING (type_contrat)
    WHERE duration >= duration_days
    GROUP BY ALL
)
SELECT *, product(1 - withdrawn / at_risk) OVER (PARTITION BY type_contrat ORDER BY duration_days) AS share_online
FROM steps
