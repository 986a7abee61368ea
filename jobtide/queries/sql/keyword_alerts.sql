-- Every offer for a data engineer, once.
-- uses: data_engineer_lines
SELECT DISTINCT * EXCLUDE (line_id, run_date) FROM data_engineer_lines
