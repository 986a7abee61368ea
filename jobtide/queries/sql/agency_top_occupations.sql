-- The occupations with the most agency offers.
-- uses: agency_load, dimensions_build
SELECT run_date, (row_number() OVER (PARTITION BY run_date ORDER BY count(*) DESC, code_rome))::INT AS rang,
       code_rome, libelle AS metier, count(*) AS nombre_offres
FROM agency_load JOIN dimensions_build ON dimension = 'metier' AND code = code_rome
GROUP BY run_date, code_rome, libelle
QUALIFY rang <= 10
