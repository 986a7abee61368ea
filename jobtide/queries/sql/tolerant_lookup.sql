-- The lowest postcode for each tolerant key of the directory.
-- uses: place_keys
SELECT tolerant_key, min(code_postal) AS code_postal
FROM (
    SELECT tolerant_key, if(regexp_full_match(code_postal, ' *\d{1,9} *'), code_postal, NULL)::INT AS code_postal
    FROM postal_directory JOIN place_keys USING (nom_de_la_commune)
    UNION ALL VALUES ('paris', 75000), ('lyon', 69000), ('marseille', 13000)
)
WHERE tolerant_key IS NOT NULL AND code_postal IS NOT NULL
GROUP BY ALL
