-- The board offers within commuting distance of every commune.
-- uses: directory_rows_in_reach
SELECT code_commune, count(DISTINCT offer_id) AS nombre_offres,
       count(DISTINCT offer_id) FILTER (is_online) AS online_offers
FROM (SELECT DISTINCT code_commune FROM postal_directory WHERE abs(longitude) <= 180 AND abs(latitude) <= 90)
LEFT JOIN directory_rows_in_reach USING (code_commune)
GROUP BY ALL
