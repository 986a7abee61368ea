-- Every cleaned board offer once, with the lowest postcode that a tolerant match finds.
-- uses: board_clean, place_keys, tolerant_lookup
SELECT run_date, titre, description, secteur, entreprise, code_postal, type_contrat, salaire_min, salaire_max,
       date_creation
FROM board_clean LEFT JOIN place_keys USING (lieu) LEFT JOIN tolerant_lookup USING (tolerant_key)
