-- Connected areas of dense hiring, across commune borders.
-- uses: located_offers
WITH RECURSIVE dense AS (
    SELECT floor(east * 16)::INT AS cell_x, floor(north * 16)::INT AS cell_y,
           count(*) AS nombre_offres, min(offer_id) AS cell_id
    FROM located_offers
    GROUP BY cell_x, cell_y
    QUALIFY nombre_offres >= avg(nombre_offres) OVER ()
), reached AS (
    SELECT cell_x, cell_y, cell_id AS origin FROM dense
    UNION
    SELECT d.cell_x, d.cell_y, origin
    FROM reached r JOIN dense d ON abs(d.cell_x - r.cell_x) <= 1 AND abs(d.cell_y - r.cell_y) <= 1
)
SELECT *, count(*) OVER by_zone AS zone_cells, (sum(nombre_offres) OVER by_zone)::BIGINT AS zone_offers
FROM (SELECT cell_x, cell_y, nombre_offres, min(origin) AS zone_id FROM dense NATURAL JOIN reached GROUP BY ALL)
WINDOW by_zone AS (PARTITION BY zone_id)
