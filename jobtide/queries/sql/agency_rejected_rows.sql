-- The stored quarantine: cleaned agency offers that do not fit the table, with all reasons.
-- uses: agency_checked
SELECT * EXCLUDE (creation_text, creation_day) FROM agency_checked WHERE reasons <> ''
