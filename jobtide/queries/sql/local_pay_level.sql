-- Each department's pay against the national median of the same occupations.
-- uses: agency_distinct_offers, agency_salary_amounts, communes
WITH paid AS (
    SELECT lieu_travail AS code_commune, pay / median(pay) OVER (PARTITION BY rome_code) AS level
    FROM agency_distinct_offers
    JOIN (SELECT offer_id, (annuel_min + annuel_max) / 2 AS pay FROM agency_salary_amounts) USING (offer_id)
    WHERE rome_code IS NOT NULL AND pay > 0 AND isfinite(pay)
)
SELECT code_departement, count(*) AS with_pay, quantile_cont(level, 0.25) AS level_q1,
       quantile_cont(level, 0.5) AS level_median, quantile_cont(level, 0.75) AS level_q3
FROM paid JOIN communes USING (code_commune)
WHERE code_commune <> '00000' AND code_departement IS NOT NULL
GROUP BY ALL
