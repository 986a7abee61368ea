-- How far hiring in each department and occupation family depends on a few employers.
-- uses: offers_in_departments
WITH shares AS (
    SELECT code_departement, left(rome_code, 1) AS famille, count(*) AS offers,
           offers / sum(offers) OVER (PARTITION BY code_departement, famille) AS employer_share
    FROM offers_in_departments
    WHERE entreprise <> 'NoName'
    GROUP BY code_departement, famille, entreprise
)
SELECT code_departement, famille, sum(offers)::BIGINT AS nombre_offres, count(*) AS employers,
       max(employer_share) AS top_share, sum(employer_share * employer_share) AS concentration
FROM shares
GROUP BY ALL
