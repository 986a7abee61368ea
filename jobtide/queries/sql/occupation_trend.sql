-- Daily demand for every occupation, with its weekly mean and change.
-- uses: agency_load, agency_days
WITH counts AS (
    SELECT code_rome, run_date, count(*) AS offers FROM agency_load WHERE code_rome IS NOT NULL GROUP BY ALL
), grid AS (
    SELECT code_rome, unnest((SELECT list(run_date) FROM agency_days)) AS run_date
    FROM (SELECT DISTINCT code_rome FROM counts)
), series AS (
    SELECT code_rome, run_date, coalesce(offers, 0) AS nombre_offres FROM grid NATURAL LEFT JOIN counts
)
SELECT today.*, avg(past.nombre_offres) FILTER (today.run_date - past.run_date BETWEEN 0 AND 6) AS week_mean,
       today.nombre_offres - max(past.nombre_offres) FILTER (today.run_date - past.run_date = 7) AS week_change,
       (rank() OVER (PARTITION BY today.run_date ORDER BY today.nombre_offres DESC))::INT AS rang
FROM series today JOIN series past ON today.code_rome = past.code_rome
GROUP BY today.code_rome, today.run_date, today.nombre_offres
