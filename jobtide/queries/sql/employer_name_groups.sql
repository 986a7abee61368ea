-- The spellings of each agency employer, resolved to one name.
-- uses: agency_distinct_offers
WITH RECURSIVE workplaces AS (
    SELECT entreprise, nullif(regexp_replace(lower(entreprise), '[^\p{L}\p{Nd}]', '', 'g'), '') AS form,
           nullif(lieu_travail, '00000') AS commune, count(*) AS offers,
           [left(form, i) || substr(form, i + 2) FOR i IN range(length(form))] AS shortened
    FROM agency_distinct_offers
    WHERE entreprise <> 'NoName'
    GROUP BY entreprise, commune
), links AS (
    SELECT a.entreprise AS here, b.entreprise AS there FROM workplaces a JOIN workplaces b USING (form)
    UNION
    SELECT a.entreprise, b.entreprise
    FROM workplaces a JOIN workplaces b USING (commune)
    WHERE length(a.form) >= 8 AND length(b.form) >= 8
      AND (list_contains(a.shortened, b.form) OR list_contains(b.shortened, a.form)
           OR list_bool_or([pair[1] = pair[2] FOR pair IN list_zip(a.shortened, b.shortened)]))
), reached AS (
    SELECT entreprise, entreprise AS here FROM workplaces
    UNION
    SELECT entreprise, there FROM reached JOIN links USING (here)
)
SELECT entreprise, first(here ORDER BY offers DESC, here) AS main_name, count(*) AS group_names,
       sum(offers)::BIGINT AS group_offers
FROM reached JOIN (SELECT entreprise AS here, sum(offers) AS offers FROM workplaces GROUP BY ALL) USING (here)
GROUP BY ALL
