-- Each located offer with every directory row within 20 km, which is under 0.2 degrees of latitude.
-- uses: located_offers
SELECT offer_id, is_online, code_commune,
       if(regexp_full_match(code_postal, ' *\d{1,9} *'), code_postal, NULL)::INT AS code_postal,
       2 * 6371 * asin(sqrt(least(
           sin(radians(latitude - north) / 2) ** 2
           + cos(radians(north)) * cos(radians(latitude)) * sin(radians(longitude - east) / 2) ** 2, 1
       ))) AS distance_km
FROM located_offers JOIN postal_directory ON latitude BETWEEN north - 0.2 AND north + 0.2
WHERE abs(longitude) <= 180 AND abs(latitude) <= 90 AND distance_km <= 20
