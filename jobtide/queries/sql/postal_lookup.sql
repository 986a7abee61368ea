-- The directory's distinct names and postcodes, and the three whole cities.
SELECT name AS place_key, if(regexp_full_match(postcode, ' *\d{1,9} *'), postcode, NULL)::INT AS code_postal
FROM (
    SELECT DISTINCT nullif(lower(nom_de_la_commune), '') AS name, nullif(code_postal, '') AS postcode
    FROM postal_directory
)
UNION ALL VALUES ('paris', 75000), ('lyon', 69000), ('marseille', 13000)
