-- The days on which a contract type or a sector has far fewer offers than usual.
-- uses: agency_clean, board_clean, feed_days
WITH counts AS (
    SELECT 'agency' AS feed, type_contrat AS segment, run_date, count(*) AS offers
    FROM agency_clean WHERE type_contrat IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'board', secteur, run_date, count(*) FROM board_clean GROUP BY ALL
), series AS (
    SELECT feed, segment, run_date, coalesce(offers, 0) AS nombre_offres
    FROM (SELECT DISTINCT feed, segment FROM counts) NATURAL JOIN feed_days NATURAL LEFT JOIN counts
)
SELECT *, median(nombre_offres) OVER earlier AS usual,
       coalesce(usual >= 10 AND nombre_offres < usual / 2, false) AS alert
FROM series
WINDOW earlier AS (PARTITION BY feed, segment ORDER BY run_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
