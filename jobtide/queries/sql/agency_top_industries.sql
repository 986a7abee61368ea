-- The industries with the most agency offers.
-- uses: agency_load, dimensions_build
SELECT run_date, (row_number() OVER (PARTITION BY run_date ORDER BY count(*) DESC, code_naf))::INT AS rang,
       code_naf, libelle AS secteur, count(*) AS nombre_offres
FROM agency_load JOIN dimensions_build ON dimension = 'secteur' AND code = code_naf
GROUP BY run_date, code_naf, libelle
QUALIFY rang <= 5
