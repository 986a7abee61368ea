-- The agency offers that are one vacancy, put up again with a new date, title or text.
-- uses: agency_distinct_offers
WITH RECURSIVE links AS (
    SELECT a.offer_id AS here, b.offer_id AS there
    FROM agency_distinct_offers a JOIN agency_distinct_offers b USING (entreprise, lieu_travail)
    WHERE entreprise <> 'NoName' AND lieu_travail <> '00000'
      AND (a.intitule = b.intitule OR a.description = b.description)
), reached AS (
    SELECT offer_id, offer_id AS here FROM agency_distinct_offers
    UNION
    SELECT offer_id, there FROM reached JOIN links USING (here)
)
SELECT reached.offer_id, min(here) AS group_id, count(*) AS group_size,
       min(list_min(days)) AS group_first_seen, max(list_max(days)) AS group_last_seen
FROM reached JOIN agency_distinct_offers member ON member.offer_id = here
GROUP BY ALL
