-- The board's raw daily files, as made from its landed responses, with numbers by value.
-- uses: board_kept_pages
SELECT run_date,
       nullif(offer ->> '$.title', '') AS title,
       nullif(offer ->> '$.company.display_name', '') AS company,
       nullif(offer ->> '$.location.display_name', '') AS location_name,
       nullif(offer ->> '$.category.label', '') AS category,
       nullif(offer ->> '$.description', '') AS description,
       nullif(offer ->> '$.created', '') AS created,
       nullif(offer ->> '$.salary_max', '')::DOUBLE AS salary_max,
       nullif(offer ->> '$.salary_min', '')::DOUBLE AS salary_min,
       nullif(offer ->> '$.contract_type', '') AS contract_type,
       nullif(offer ->> '$.longitude', '')::DOUBLE AS longitude,
       nullif(offer ->> '$.latitude', '')::DOUBLE AS latitude
FROM (SELECT run_date, unnest(results) AS offer FROM board_kept_pages)
