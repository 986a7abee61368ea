-- Missing values, distinct values and the longest value of every raw column, by day.
-- uses: agency_lines, board_lines
WITH cells AS (
    SELECT 'agency' AS feed, *
    FROM agency_lines UNPIVOT INCLUDE NULLS (cell FOR field_name IN (COLUMNS(* EXCLUDE (line_id, run_date))))
    UNION ALL
    SELECT 'board', *
    FROM board_lines UNPIVOT INCLUDE NULLS (cell FOR field_name IN (COLUMNS(* EXCLUDE (line_id, run_date))))
)
SELECT feed, run_date, field_name, count(*) AS raw_rows, count(*) - count(cell) AS missing_rows,
       count(DISTINCT cell) AS distinct_values, max(length(cell))::INT AS max_length
FROM cells
GROUP BY ALL
