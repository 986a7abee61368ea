-- The board's offers as cleaned from its raw daily files.
-- uses: board_recoded
SELECT DISTINCT ON (run_date, content)
       run_date, titre, description, secteur, entreprise, lieu, type_contrat, salaire_min, salaire_max, date_creation
FROM board_recoded
WHERE has_sector AND has_contract
