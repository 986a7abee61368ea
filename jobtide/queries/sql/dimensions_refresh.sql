-- The stored dimensions after later downloads have added the codes that they lacked.
-- uses: dimensions_build, reference_lists_read
WITH candidates AS (
    SELECT * FROM dimensions_build
    UNION ALL BY NAME
    SELECT list_name AS dimension, code, libelle,
           if(regexp_full_match(code_postal, ' *\d{1,9} *'), code_postal, NULL)::INT AS code_postal,
           code_departement, download_id AS added_by, fetched_at, entry_no
    FROM reference_lists_read
    JOIN (SELECT download_id, fetched_at FROM list_responses) USING (download_id)
    WHERE list_name <> 'categorie' AND code IS NOT NULL
)
SELECT dimension, code, libelle, code_postal, code_departement, added_by
FROM candidates
QUALIFY row_number() OVER (PARTITION BY dimension, code ORDER BY fetched_at NULLS FIRST, added_by, entry_no) = 1
