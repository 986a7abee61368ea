-- Which occupations each department asks for more than the country does.
-- uses: offers_in_departments
SELECT *, nombre_offres / sum(nombre_offres) OVER (PARTITION BY code_departement) AS local_share,
       local_share / (sum(nombre_offres) OVER (PARTITION BY rome_code) / sum(nombre_offres) OVER ()) AS specialisation
FROM (SELECT code_departement, rome_code, count(*) AS nombre_offres FROM offers_in_departments GROUP BY ALL)
