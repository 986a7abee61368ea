-- The board offers that have usable coordinates.
-- uses: board_distinct_offers
SELECT offer_id,
       if(regexp_full_match(longitude, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'), longitude, NULL)::DOUBLE
           AS east,
       if(regexp_full_match(latitude, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'), latitude, NULL)::DOUBLE
           AS north,
       list_max(days) = (SELECT max(run_date) FROM board_offers) AS is_online
FROM board_distinct_offers
WHERE abs(east) <= 180 AND abs(north) <= 90
