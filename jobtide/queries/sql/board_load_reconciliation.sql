-- What became of each day's raw board lines.
-- uses: board_days, board_recoded, place_keys, postal_lookup
SELECT run_date, raw_rows, raw_rows - count(*) AS repeated_rows,
       count(*) FILTER (NOT has_sector) AS bad_category_rows,
       count(*) FILTER (has_sector AND NOT has_contract) AS bad_contract_rows,
       count(*) FILTER (has_sector AND has_contract AND matches IS NULL) AS unmatched_rows,
       count(matches) FILTER (has_sector AND has_contract) AS matched_rows,
       coalesce(sum(matches) FILTER (has_sector AND has_contract), 0)::BIGINT AS loaded_rows
FROM (SELECT DISTINCT run_date, content, has_sector, has_contract, lieu FROM board_recoded)
JOIN board_days USING (run_date)
LEFT JOIN place_keys USING (lieu)
LEFT JOIN (SELECT place_key, count(*) AS matches FROM postal_lookup GROUP BY ALL) USING (place_key)
GROUP BY run_date, raw_rows
