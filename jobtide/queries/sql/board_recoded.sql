-- The board's lines with the results of the two tests and the cleaned columns.
-- uses: board_lines
SELECT *,
       [title, company, location_name, category, description, created, salary_max::TEXT, salary_min::TEXT,
        contract_type, longitude::TEXT, latitude::TEXT] AS content,
       coalesce(category LIKE 'Emplois%' OR category = 'Unknown', false) AS has_sector,
       coalesce(contract_type IN ('permanent', 'contract'), true) AS has_contract,
       title AS titre,
       replace(replace(category, 'Emplois ', ''), 'Unknown', 'Autres') AS secteur,
       company AS entreprise,
       location_name AS lieu,
       CASE contract_type WHEN 'permanent' THEN 'CDI' WHEN 'contract' THEN 'CDD' ELSE 'non communiqué' END
           AS type_contrat,
       if(regexp_full_match(salary_min::TEXT, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'),
          salary_min::TEXT, NULL)::FLOAT AS salaire_min,
       if(regexp_full_match(salary_max::TEXT, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'),
          salary_max::TEXT, NULL)::FLOAT AS salaire_max,
       if(regexp_matches(created, '^\d{4}-\d\d-\d\d($|[T ])') AND created NOT LIKE '0000%',
          try_cast(left(created, 10) AS DATE), NULL) AS date_creation
FROM board_lines
