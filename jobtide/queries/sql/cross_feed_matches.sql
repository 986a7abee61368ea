-- The pairs of an agency and a board offer that advertise the same vacancy.
-- uses: unified_offers
WITH keyed AS (
    SELECT feed, offer_id, date_creation,
           nullif(regexp_replace(lower(titre), '[^\p{L}\p{Nd}]', '', 'g'), '') AS title,
           nullif(regexp_replace(lower(entreprise), '[^\p{L}\p{Nd}]', '', 'g'), '') AS employer,
           code_postal // 1000 AS area
    FROM unified_offers
)
SELECT a.offer_id AS agency_offer_id, b.offer_id AS board_offer_id,
       (b.date_creation - a.date_creation)::INT AS days_apart
FROM keyed a JOIN keyed b USING (title, employer, area)
WHERE a.feed = 'agency' AND b.feed = 'board' AND abs(days_apart) <= 3
