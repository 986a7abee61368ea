-- Daily offers and employers by department, family and contract type, with all subtotals.
-- uses: agency_load, communes
SELECT run_date, grouping(code_departement, famille, code_contrat)::INT AS subtotal,
       code_departement, famille, code_contrat, count(*) AS nombre_offres,
       count(DISTINCT nullif(nom_entreprise, 'NoName')) AS employers
FROM (SELECT *, left(code_rome, 1) AS famille FROM agency_load JOIN communes USING (code_commune))
GROUP BY run_date, CUBE (code_departement, famille, code_contrat)
