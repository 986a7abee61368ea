-- The board's sectors with the ids that callers use.
-- uses: board_sector_figures
SELECT run_date, (row_number() OVER (PARTITION BY run_date ORDER BY secteur) - 1)::INT AS secteur_id, secteur
FROM board_sector_figures
