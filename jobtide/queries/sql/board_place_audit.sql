-- Each board place name with its key, and whether its offers vanish or multiply.
-- uses: board_clean, place_keys, postal_lookup
SELECT lieu, place_key, count(*) AS offer_rows, coalesce(matches, 0) AS lookup_rows
FROM board_clean
JOIN place_keys USING (lieu)
LEFT JOIN (SELECT place_key, count(*) AS matches FROM postal_lookup GROUP BY ALL) USING (place_key)
GROUP BY ALL
