-- The board's sectors ranked by their number of rows.
-- uses: board_sector_figures
SELECT run_date, secteur, nombre_offres,
       (row_number() OVER (PARTITION BY run_date ORDER BY nombre_offres DESC, secteur))::INT AS rang
FROM board_sector_figures
