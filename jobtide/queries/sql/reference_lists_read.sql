-- Every entry of every usable download of a list, with its place in that list.
WITH usable AS (
    SELECT download_id, list_name, if(list_name = 'categorie', '$.results', '$') AS path,
           if(json_type(try_cast(body AS JSON), path) = 'ARRAY', json_extract(body, path)::JSON[], NULL) AS entries
    FROM list_responses
    WHERE list_name IN ('metier', 'secteur', 'type_contrat', 'commune', 'categorie')
), entries AS (
    SELECT download_id, list_name, unnest(entries) AS entry, unnest(range(len(entries))) AS entry_no
    FROM usable
)
SELECT download_id, entry_no, list_name,
       nullif(entry ->> if(list_name = 'categorie', '$.tag', '$.code'), '') AS code,
       nullif(entry ->> if(list_name = 'categorie', '$.label', '$.libelle'), '') AS libelle,
       if(list_name = 'commune', nullif(entry ->> '$.codePostal', ''), NULL) AS code_postal,
       if(list_name = 'commune', nullif(entry ->> '$.codeDepartement', ''), NULL) AS code_departement
FROM entries
