-- The stored table of both feeds' offers in common columns.
-- uses: agency_distinct_offers, agency_salary_amounts, creation_days, communes
-- uses: board_distinct_offers, place_keys, tolerant_lookup
SELECT 'agency' AS feed, offer_id, intitule AS titre, entreprise, type_contrat, code_postal,
       creation_day AS date_creation, annuel_min AS salaire_min, annuel_max AS salaire_max
FROM agency_distinct_offers
JOIN agency_salary_amounts USING (offer_id)
LEFT JOIN creation_days ON date_creation = creation_text
LEFT JOIN communes ON code_commune = nullif(lieu_travail, '00000')
UNION ALL
SELECT 'board', offer_id, titre, entreprise, nullif(type_contrat, 'non communiqué'), code_postal,
       date_creation, salaire_min::DOUBLE, salaire_max::DOUBLE
FROM board_distinct_offers LEFT JOIN place_keys USING (lieu) LEFT JOIN tolerant_lookup USING (tolerant_key)
