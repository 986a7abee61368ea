-- The codes that load unchecked and then drop out of joins with their dimension.
-- uses: agency_load, dimensions_build
WITH used AS (
    SELECT run_date, unnest(['metier', 'secteur', 'type_contrat']) AS dimension,
           unnest([code_rome, code_naf, code_contrat]) AS code
    FROM agency_load
)
SELECT dimension, code, count(*) AS offer_rows, min(run_date) AS first_seen, max(run_date) AS last_seen
FROM used ANTI JOIN dimensions_build USING (dimension, code)
WHERE code IS NOT NULL
GROUP BY ALL
