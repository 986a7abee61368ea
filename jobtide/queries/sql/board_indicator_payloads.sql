-- The board's indicators as the stored JSON documents that a service hands out.
-- uses: board_offer_count, board_sectors, board_offers_per_sector, board_max_salary
WITH items (run_date, indicator, rang, item) AS (
    SELECT run_date, 'count', 1, json_object('nombre_offres', nombre_offres)
    FROM board_offer_count
    UNION ALL
    SELECT run_date, 'sectors', secteur_id, json_object('secteur_id', secteur_id, 'secteur', secteur)
    FROM board_sectors
    UNION ALL
    SELECT run_date, 'per_sector', rang, json_object('secteur', secteur, 'nombre_offres', nombre_offres)
    FROM board_offers_per_sector
    UNION ALL
    SELECT run_date, 'max_salary', rang,
           concat('{"secteur":', to_json(secteur), ',"salaire_max":', coalesce(amount, 'null'), '}')
    FROM (
        -- The shortest digits that give the float back, with an exponent if it is very large or small.
        SELECT *, CASE
            WHEN isinf(salaire_max) THEN if(salaire_max > 0, '"Infinity"', '"-Infinity"')
            WHEN salaire_max = 0 OR abs(salaire_max) >= 1e-3 AND abs(salaire_max) < 1e7 THEN salaire_max::VARCHAR
            ELSE regexp_replace(printf('%.8E', salaire_max::VARCHAR::DOUBLE), '(\.\d+?)0*E\+?(-?)0*', '\1E\2')
        END AS amount
        FROM board_max_salary
    )
)
SELECT run_date, indicator, concat('[', string_agg(item, ',' ORDER BY rang), ']') AS payload
FROM (SELECT run_date, unnest(['count', 'sectors', 'per_sector', 'max_salary']) AS indicator FROM board_offer_count)
NATURAL LEFT JOIN items
GROUP BY ALL
