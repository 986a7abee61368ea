-- The held-back offers that load once later downloads have added their communes.
-- uses: agency_valid, dimensions_refresh
SELECT * FROM agency_valid
WHERE code_commune IN (SELECT code FROM dimensions_refresh WHERE dimension = 'commune' AND added_by IS NOT NULL)
