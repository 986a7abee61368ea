-- The board's sectors ranked by their highest salary.
-- uses: board_sector_figures
SELECT run_date, secteur, salaire_max,
       (row_number() OVER (PARTITION BY run_date ORDER BY salaire_max DESC NULLS FIRST, secteur))::INT AS rang
FROM board_sector_figures
