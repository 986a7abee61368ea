-- Each feed's offers per postal area, and what the board adds to the agency's.
-- uses: unified_offers, cross_feed_matches
SELECT coalesce(code_postal // 1000, -1) AS postal_area,
       count(*) FILTER (feed = 'agency') AS from_agency,
       count(*) FILTER (feed = 'board') AS from_board,
       count(*) FILTER (feed = 'board' AND offer_id IN (SELECT board_offer_id FROM cross_feed_matches))
           AS board_matched,
       count(*) FILTER (feed = 'agency' OR offer_id NOT IN (SELECT board_offer_id FROM cross_feed_matches)) AS combined
FROM unified_offers
GROUP BY postal_area
