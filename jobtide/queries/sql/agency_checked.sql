-- The cleaned agency rows with the columns that do not fit the offer table.
-- uses: agency_clean, creation_days
SELECT *, concat_ws(
    ',',
    if(length(rome_code) > 5, 'rome_code', NULL),
    if(length(code_naf) > 6, 'code_naf', NULL),
    if(length(type_contrat) > 3, 'type_contrat', NULL),
    if(length(lieu_travail) > 5, 'lieu_travail', NULL),
    if(length(intitule) > 500, 'intitule', NULL),
    if(length(entreprise) > 1000, 'entreprise', NULL),
    if(date_creation IS NOT NULL AND creation_day IS NULL, 'date_creation', NULL),
    if(length(salaire) > 1000, 'salaire', NULL),
    if(length(description) > 10000, 'description', NULL)
) AS reasons
FROM agency_clean LEFT JOIN creation_days ON date_creation = creation_text
