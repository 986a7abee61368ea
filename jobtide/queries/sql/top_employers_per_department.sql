-- The employers with the most agency offers in each department, by day.
-- uses: agency_load, communes
SELECT run_date, code_departement,
       (row_number() OVER (PARTITION BY run_date, code_departement ORDER BY count(*) DESC, nom_entreprise))::INT
           AS rang,
       nom_entreprise, count(*) AS nombre_offres, count(DISTINCT code_commune) AS communes
FROM agency_load JOIN communes USING (code_commune)
WHERE nom_entreprise <> 'NoName' AND code_commune <> '00000' AND code_departement IS NOT NULL
GROUP BY run_date, code_departement, nom_entreprise
QUALIFY rang <= 10
