-- The board's offer table as its readers see it: the latest day only.
-- uses: board_load
SELECT * FROM board_load WHERE run_date = (SELECT max(run_date) FROM board_offers)
