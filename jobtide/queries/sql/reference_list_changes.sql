-- The codes that the newest lists have added, dropped or changed since the first build.
-- uses: dimensions_build, dimensions_csv_export, reference_lists_read
SELECT dimension, code,
       CASE WHEN s.code IS NULL THEN 'added' WHEN n.code IS NULL THEN 'dropped' ELSE 'changed' END AS change_kind,
       s.libelle AS stored_libelle, n.libelle AS newest_libelle
FROM dimensions_build s
FULL JOIN dimensions_csv_export n USING (dimension, code)
WHERE dimension IN (SELECT list_name FROM reference_lists_read)
  AND (s.code, s.libelle, s.code_postal, s.code_departement)
      IS DISTINCT FROM (n.code, n.libelle, n.code_postal, n.code_departement)
