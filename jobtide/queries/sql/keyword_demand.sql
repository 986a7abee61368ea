-- How many offers of each feed mention the terms of a watch list, by day.
-- uses: agency_clean, board_clean
WITH texts AS (
    SELECT 'agency' AS feed, run_date, lower(intitule) AS title, lower(description) AS description FROM agency_clean
    UNION ALL
    SELECT 'board', run_date, lower(titre), lower(description) FROM board_clean
), searches AS (
    SELECT *, unnest([
        'data engineer', 'ingénieur data', 'python', 'sql', 'télétravail', 'anglais', 'permis b', 'alternance'
    ]) AS term
    FROM texts
)
SELECT feed, run_date, term,
       count(*) FILTER (contains(title, term) OR contains(description, term)) AS nombre_offres,
       count(*) FILTER (contains(title, term)) AS in_title, nombre_offres / count(*) AS offer_share
FROM searches
GROUP BY feed, run_date, term
