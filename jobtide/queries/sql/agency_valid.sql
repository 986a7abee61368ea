-- The cleaned agency rows that fit the offer table, named and typed as there.
-- uses: agency_checked
SELECT run_date, rome_code AS code_rome, code_naf, type_contrat AS code_contrat, lieu_travail AS code_commune,
       intitule, entreprise AS nom_entreprise, creation_day AS date_creation, salaire,
       description AS description_
FROM agency_checked
WHERE reasons = ''
