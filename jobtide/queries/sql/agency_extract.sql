-- The agency's raw daily files, as made from its landed responses.
-- uses: agency_kept_pages
SELECT run_date,
       nullif(offer ->> '$.romeCode', '') AS rome_code,
       nullif(offer ->> '$.codeNAF', '') AS code_naf,
       nullif(offer ->> '$.typeContrat', '') AS type_contrat,
       nullif(offer ->> '$.lieuTravail.commune', '') AS lieu_travail,
       nullif(offer ->> '$.intitule', '') AS intitule,
       nullif(offer ->> '$.entreprise.nom', '') AS entreprise,
       nullif(offer ->> '$.dateCreation', '') AS date_creation,
       concat_ws(
           ' ',
           coalesce(offer ->> '$.salaire.libelle', 'None'),
           coalesce(offer ->> '$.salaire.commentaire', 'None'),
           coalesce(offer ->> '$.salaire.complement1', 'None'),
           coalesce(offer ->> '$.salaire.complement2', 'None')
       ) AS salaire,
       replace(nullif(offer ->> '$.description', ''), chr(10), ' ') AS description
FROM (SELECT run_date, unnest(results) AS offer FROM agency_kept_pages)
