-- All board offers of the sector that has an id.
-- uses: board_load, board_sectors
SELECT * FROM board_load SEMI JOIN (SELECT * FROM board_sectors WHERE secteur_id = 8) USING (run_date, secteur)
