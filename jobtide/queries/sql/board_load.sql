-- The board's offer table, as loaded from its raw daily files and the postal file.
-- uses: board_clean, place_keys, postal_lookup
SELECT run_date, titre, description, secteur, entreprise, code_postal, type_contrat, salaire_min, salaire_max,
       date_creation
FROM board_clean JOIN place_keys USING (lieu) JOIN postal_lookup USING (place_key)
