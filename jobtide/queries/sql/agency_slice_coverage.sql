-- Each day's collection against the full grid of contract types and occupations.
-- uses: agency_slice_outcomes, dimensions_build
WITH searches AS (
    SELECT code AS code_rome,
           unnest((SELECT list(code) FROM dimensions_build WHERE dimension = 'type_contrat')) AS code_contrat
    FROM dimensions_build
    WHERE dimension = 'metier'
), grid AS (
    SELECT *, unnest((SELECT list(DISTINCT run_date) FROM agency_responses)) AS run_date FROM searches
)
SELECT run_date, code_contrat, code_rome, count(crawl_id) AS crawls,
       coalesce(arg_min(outcome, list_position(['complete', 'truncated', 'failed'], outcome)), 'missing') AS outcome,
       coalesce(max(offers), 0) AS offers
FROM grid NATURAL LEFT JOIN agency_slice_outcomes
GROUP BY ALL
