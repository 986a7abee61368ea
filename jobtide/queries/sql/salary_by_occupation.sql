-- Exact quartiles of the yearly pay offered in each occupation.
-- uses: agency_distinct_offers, agency_salary_amounts
SELECT rome_code, count(*) AS nombre_offres, count(pay) AS with_pay, quantile_cont(pay, 0.25) AS pay_q1,
       quantile_cont(pay, 0.5) AS pay_median, quantile_cont(pay, 0.75) AS pay_q3
FROM agency_distinct_offers
JOIN (SELECT offer_id, (annuel_min + annuel_max) / 2 AS pay FROM agency_salary_amounts) USING (offer_id)
WHERE rome_code IS NOT NULL
GROUP BY ALL
