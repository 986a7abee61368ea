-- One row for each offer and day on which it has a line.
-- uses: agency_distinct_offers, board_distinct_offers
SELECT 'agency' AS feed, offer_id, unnest(days) AS run_date FROM agency_distinct_offers
UNION ALL
SELECT 'board', offer_id, unnest(days) FROM board_distinct_offers
