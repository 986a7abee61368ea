-- The entries of each list's newest download that has any.
-- uses: reference_lists_read
SELECT list_name AS dimension, entry_no, code, libelle, code_postal, code_departement
FROM reference_lists_read
JOIN (SELECT download_id, fetched_at FROM list_responses) USING (download_id)
QUALIFY rank() OVER (PARTITION BY list_name ORDER BY fetched_at DESC, download_id DESC) = 1
