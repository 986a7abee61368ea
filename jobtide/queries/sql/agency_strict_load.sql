-- For each day, whether an all-or-nothing load took it, and what readers then saw.
-- uses: agency_load_reconciliation
SELECT run_date, rejected_rows AS invalid_rows, rejected_rows = 0 AS published,
       max(run_date) FILTER (rejected_rows = 0) OVER so_far AS served_date,
       coalesce(arg_max(loaded_rows, run_date) FILTER (rejected_rows = 0) OVER so_far, 0) AS served_rows
FROM agency_load_reconciliation
WINDOW so_far AS (ORDER BY run_date)
