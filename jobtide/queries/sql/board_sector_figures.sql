-- The number of rows and the highest salary of each board sector.
-- uses: board_load
SELECT run_date, secteur, count(*) AS nombre_offres, max(salaire_max) AS salaire_max FROM board_load GROUP BY ALL
