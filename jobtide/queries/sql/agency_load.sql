-- The agency's offer table, as loaded from the cleaned files.
-- uses: agency_valid, communes
SELECT * FROM agency_valid SEMI JOIN communes USING (code_commune)
