-- The number of rows in the board's offer table.
-- uses: board_days, board_load
SELECT run_date, count(secteur) AS nombre_offres FROM board_days LEFT JOIN board_load USING (run_date) GROUP BY ALL
