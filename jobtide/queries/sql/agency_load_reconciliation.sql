-- What became of each day's raw agency lines.
-- uses: agency_days, agency_checked, communes
SELECT run_date, raw_rows, raw_rows - count(*) AS repeated_rows,
       count(*) FILTER (reasons <> '') AS rejected_rows,
       count(*) FILTER (reasons = '' AND code_commune IS NULL) AS unknown_commune_rows,
       count(*) FILTER (reasons = '' AND code_commune IS NOT NULL) AS loaded_rows,
       count(*) FILTER (reasons = '' AND code_commune = '00000') AS placeless_rows
FROM agency_days
JOIN agency_checked USING (run_date)
LEFT JOIN communes ON lieu_travail = code_commune
GROUP BY run_date, raw_rows
