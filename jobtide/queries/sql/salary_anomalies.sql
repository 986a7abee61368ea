-- The offers whose pay is inverted, or four times off the median of their segment.
-- uses: unified_offers
WITH segments AS (
    SELECT 'agency' AS feed, offer_id, left(rome_code, 1) AS segment FROM agency_distinct_offers
    UNION ALL SELECT 'board', offer_id, secteur FROM board_distinct_offers
), compared AS (
    SELECT feed, offer_id, segment, salaire_min, salaire_max,
           median(coalesce((salaire_min + salaire_max) / 2, salaire_min, salaire_max))
               OVER (PARTITION BY feed, segment) AS usual_pay
    FROM unified_offers JOIN segments USING (feed, offer_id)
    WHERE salaire_min IS NOT NULL OR salaire_max IS NOT NULL
)
SELECT *, concat_ws(
    ',',
    if(salaire_min > salaire_max, 'inverted', NULL),
    if(salaire_min < usual_pay / 4 OR salaire_max < usual_pay / 4, 'low', NULL),
    if(salaire_min > usual_pay * 4 OR salaire_max > usual_pay * 4, 'high', NULL)
) AS reasons
FROM compared
WHERE reasons <> ''
