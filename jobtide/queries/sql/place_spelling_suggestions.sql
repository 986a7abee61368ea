-- The directory name that is probably meant by each board place that matches nothing.
-- uses: board_clean, place_keys, tolerant_lookup
WITH unmatched AS (
    SELECT tolerant_key AS place_key, count(*) AS offer_rows
    FROM board_clean JOIN place_keys USING (lieu)
    WHERE tolerant_key NOT IN (SELECT tolerant_key FROM tolerant_lookup)
    GROUP BY ALL
), wide_letters AS (
    -- DuckDB counts edits in bytes, so each non-ASCII letter is first swapped for an unused capital.
    SELECT coalesce(string_agg(DISTINCT letter, '' ORDER BY letter), '') AS letters
    FROM (
        SELECT unnest(regexp_extract_all(name, '[^[:ascii:]]')) AS letter
        FROM (SELECT tolerant_key AS name FROM tolerant_lookup UNION SELECT place_key FROM unmatched)
    )
), words AS (
    SELECT *, translate(place_key, (FROM wide_letters), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS word FROM unmatched
), entries AS (
    SELECT *, translate(tolerant_key, (FROM wide_letters), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS entry
    FROM tolerant_lookup
)
SELECT place_key, offer_rows, tolerant_key AS suggestion, levenshtein(word, entry)::INT AS edits, code_postal
FROM words LEFT JOIN entries ON abs(length(word) - length(entry)) <= 2 AND levenshtein(word, entry) <= 2
QUALIFY row_number() OVER (PARTITION BY place_key ORDER BY edits, suggestion) = 1
