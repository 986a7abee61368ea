-- Both keys of every place that the board or the directory names.
-- uses: board_lines
WITH names AS (
    SELECT location_name AS lieu, NULL AS nom_de_la_commune, split_part(location_name, ',', 1) AS name
    FROM board_lines
    UNION
    SELECT NULL, nom_de_la_commune, nom_de_la_commune FROM postal_directory
), folded AS (
    SELECT lieu, nom_de_la_commune, [
        array_to_string([
            CASE WHEN letter = 'œ' THEN 'oe' WHEN letter = 'æ' THEN 'ae' WHEN letter = 'ß' THEN 'ss'
                 WHEN letter = '’' THEN ''''
                 WHEN unicode(letter) BETWEEN 768 AND 879 THEN ''
                 WHEN regexp_full_match(strip_accents(letter), '[a-z]') THEN strip_accents(letter)
                 ELSE letter END
            FOR letter IN regexp_extract_all(form, '(?s).')
        ], '')
        FOR form IN [translate(replace(lower(name), 'saint', 'st'), '-''', '  '), lower(name)]
    ] AS forms
    FROM names
)
SELECT lieu, nom_de_la_commune, coalesce(forms[1], '') AS place_key,
       nullif(replace(trim(regexp_replace(forms[2], '[- '']+', ' ', 'g'), ' '), 'saint', 'st'), '') AS tolerant_key
FROM folded
