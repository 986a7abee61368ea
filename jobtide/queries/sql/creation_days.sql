-- The agency's readable creation times, with the dates that they start with.
-- uses: agency_lines
SELECT DISTINCT date_creation AS creation_text, try_cast(left(date_creation, 10) AS DATE) AS creation_day
FROM agency_lines
WHERE regexp_matches(date_creation, '^\d{4}-\d\d-\d\d($|[T ])') AND year(creation_day) > 0
