-- The agency's cleaned daily files: no repeats, and the four defaults filled in.
-- uses: agency_lines
SELECT * REPLACE (
    coalesce(code_naf, '00.00X') AS code_naf,
    coalesce(lieu_travail, '00000') AS lieu_travail,
    coalesce(entreprise, 'NoName') AS entreprise,
    coalesce(salaire, '39800') AS salaire
)
FROM (
    SELECT DISTINCT run_date, rome_code, code_naf, type_contrat, lieu_travail, intitule, entreprise,
                    date_creation, salaire, description
    FROM agency_lines
)
