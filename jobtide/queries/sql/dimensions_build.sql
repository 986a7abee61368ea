-- The four stored dimensions, as built from the lists and the hand-written rows.
-- uses: list_entries
WITH hand_written (dimension, code, code_postal, libelle, code_departement) AS (
    VALUES
        ('secteur', '00.00X', NULL, 'NoName', NULL),
        ('commune', '00000', 0, 'Noname', '000'),
        ('commune', '75056', 75000, 'Paris', '75'),
        ('commune', '69152', 69310, 'Paris', '75'),
        ('commune', '13055', 13000, 'Marseille', '13'),
        ('commune', '69123', 69000, 'Lyon', '69'),
        ('commune', '50602', 50110, 'Tourlaville', '50'),
        ('commune', '50015', 50660, 'Annoville', '50'),
        ('commune', '75007', 70107, '7eme Paris', '75'),
        ('commune', '01039', 1350, 'Beon', '01'),
        ('commune', '85041', 64410, 'CEZAIS', '85')
), candidates AS (
    SELECT dimension, code, entry_no, nullif(libelle, '') AS libelle,
           if(regexp_full_match(code_postal, ' *\d{1,9} *'), code_postal, NULL)::INT AS code_postal,
           nullif(code_departement, '') AS code_departement
    FROM list_entries
    WHERE code <> '' AND dimension <> 'categorie'
    UNION ALL BY NAME SELECT * FROM hand_written
)
SELECT dimension, code, libelle, code_postal, code_departement
FROM candidates
QUALIFY row_number() OVER (PARTITION BY dimension, code ORDER BY entry_no NULLS FIRST) = 1
