-- The agency's raw lines, with empty text as null.
SELECT line_id, run_date, nullif(COLUMNS(* EXCLUDE (line_id, run_date, file_id, landed_at)), '')
FROM agency_offers
