-- The leading communes of every occupation.
-- uses: agency_load, communes
SELECT run_date, code_rome,
       (row_number() OVER (PARTITION BY run_date, code_rome ORDER BY count(*) DESC, code_commune))::INT AS rang,
       code_commune, ville, count(*) AS nombre_offres
FROM agency_load JOIN communes USING (code_commune)
WHERE code_rome IS NOT NULL
GROUP BY run_date, code_rome, code_commune, ville
QUALIFY rang <= 10
