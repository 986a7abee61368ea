-- The cleaned board offers that the load has set aside for want of a postcode.
-- uses: board_clean, place_keys, postal_lookup
SELECT * FROM board_clean ANTI JOIN (SELECT lieu FROM place_keys JOIN postal_lookup USING (place_key)) USING (lieu)
