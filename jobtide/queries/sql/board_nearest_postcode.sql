-- A postcode for each board offer from its coordinates.
-- uses: located_offers, directory_rows_in_reach
SELECT offer_id, code_postal, distance_km
FROM located_offers
LEFT JOIN (SELECT * FROM directory_rows_in_reach WHERE code_postal IS NOT NULL) USING (offer_id)
QUALIFY row_number() OVER (PARTITION BY offer_id ORDER BY distance_km, code_postal) = 1
