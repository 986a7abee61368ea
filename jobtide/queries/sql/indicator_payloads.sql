-- The agency's rankings as the stored JSON documents that a service hands out.
-- uses: agency_days, agency_top_industries, agency_top_occupations
-- uses: agency_top_communes, agency_top_communes_for_occupation
WITH items (run_date, indicator, rang, item) AS (
    SELECT run_date, 'sector', rang, json_object('secteur', secteur, 'Code Naf', code_naf)
    FROM agency_top_industries
    UNION ALL
    SELECT run_date, 'job', rang, json_object('Metier', metier, 'Code Rome', code_rome)
    FROM agency_top_occupations
    UNION ALL
    SELECT run_date, 'city', rang, json_object('Ville', ville, 'Nombre_Offre', nombre_offres)
    FROM agency_top_communes
    UNION ALL
    SELECT run_date, 'city_for_job', rang, json_object('Ville', ville, 'Nombre_Offre', nombre_offres)
    FROM agency_top_communes_for_occupation
)
SELECT run_date, indicator, concat('[', string_agg(item, ',' ORDER BY rang), ']') AS payload
FROM (SELECT run_date, unnest(['sector', 'job', 'city', 'city_for_job']) AS indicator FROM agency_days)
NATURAL LEFT JOIN items
GROUP BY ALL
