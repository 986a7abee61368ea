-- The agency's raw lines that landed on the day they were collected.
SELECT * FROM main.agency_offers WHERE landed_at::DATE <= run_date
