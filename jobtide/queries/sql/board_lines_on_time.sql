-- The board's raw lines that landed on the day they were collected.
SELECT * FROM main.board_offers WHERE landed_at::DATE <= run_date
