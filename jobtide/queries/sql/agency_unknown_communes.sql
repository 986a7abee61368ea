-- The commune codes that keep valid agency offers out of the table.
-- uses: agency_valid, communes
SELECT run_date, code_commune, count(*) AS nombre_offres
FROM agency_valid ANTI JOIN communes USING (code_commune)
GROUP BY ALL
