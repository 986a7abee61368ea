-- The raw agency lines that ask for a data engineer.
-- uses: agency_lines
SELECT * FROM agency_lines
WHERE rome_code = 'M1811'
   OR regexp_matches(lower(intitule), 'data engineer|ingénieur data')
   OR regexp_matches(lower(description), 'data engineer|ingénieur data')
