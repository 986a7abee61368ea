-- The communes with the most agency offers.
-- uses: agency_load, communes
SELECT run_date, (row_number() OVER (PARTITION BY run_date ORDER BY count(*) DESC, code_commune))::INT AS rang,
       code_commune, ville, count(*) AS nombre_offres
FROM agency_load JOIN communes USING (code_commune)
GROUP BY run_date, code_commune, ville
QUALIFY rang <= 10
