-- The coded agency offers whose department is known.
-- uses: agency_distinct_offers, communes
SELECT code_departement, rome_code, entreprise
FROM agency_distinct_offers JOIN communes ON lieu_travail = code_commune
WHERE rome_code IS NOT NULL AND code_commune <> '00000' AND code_departement IS NOT NULL
