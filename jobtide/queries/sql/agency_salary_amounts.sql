-- Each agency offer's free-text salary as yearly amounts.
-- uses: agency_distinct_offers
WITH parts AS (
    SELECT offer_id, unnest(regexp_extract(
        replace(coalesce(salaire, ''), ',', '.'),
        '^(Horaire|Mensuel|Annuel) de (\d+(?:\.\d+)?) Euros(?: à (\d+(?:\.\d+)?) Euros)?'
        || '(?: sur (\d+(?:\.\d+)?) mois)?',
        ['unit', 'a', 'b', 'months']
    ))
    FROM agency_distinct_offers
), amounts AS (
    SELECT offer_id, nullif(unit, '') AS unite, [try_cast(a AS DOUBLE), try_cast(b AS DOUBLE)] AS bounds,
           CASE unit WHEN 'Horaire' THEN 1820
                     WHEN 'Mensuel' THEN coalesce(try_cast(months AS DOUBLE), 12)
                     WHEN 'Annuel' THEN 1 END AS factor
    FROM parts
)
SELECT offer_id, unite, list_min(bounds) * factor AS annuel_min, list_max(bounds) * factor AS annuel_max
FROM amounts
