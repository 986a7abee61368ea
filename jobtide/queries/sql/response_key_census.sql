-- Every key path and JSON type of the extracted offers, by feed and day.
-- uses: agency_kept_pages, board_kept_pages
WITH RECURSIVE offers AS MATERIALIZED (
    SELECT *, row_number() OVER () AS offer_no, count(*) OVER (PARTITION BY feed, run_date) AS total
    FROM (
        SELECT 'agency' AS feed, run_date, unnest(results) AS offer FROM agency_kept_pages
        UNION ALL SELECT 'board', run_date, unnest(results) FROM board_kept_pages
    )
), members (offer_no, key_path, content) AS (
    SELECT offer_no, NULL::VARCHAR, offer FROM offers
    UNION ALL
    SELECT offer_no, concat_ws('.', key_path, entry.key), entry.value
    FROM (
        SELECT offer_no, key_path, unnest(map_entries(content::MAP(VARCHAR, JSON))) AS entry
        FROM members
        WHERE json_type(content) = 'OBJECT'
    )
)
SELECT feed, run_date, key_path, json_type, count(DISTINCT offer_no) AS nombre_offres,
       nombre_offres / any_value(total) AS offer_share,
       min(run_date) OVER (PARTITION BY feed, key_path, json_type) AS first_seen
FROM (
    SELECT offer_no, key_path, CASE
        WHEN json_type(content) = 'VARCHAR' THEN 'string'
        WHEN json_type(content) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(coalesce(json_type(content), 'NULL'))
    END AS json_type
    FROM members
    WHERE key_path IS NOT NULL
) JOIN offers USING (offer_no)
GROUP BY feed, run_date, key_path, json_type
