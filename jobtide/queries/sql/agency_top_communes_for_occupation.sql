-- The communes with the most agency offers for one occupation.
-- uses: top_communes_per_occupation
SELECT * EXCLUDE (code_rome) FROM top_communes_per_occupation WHERE code_rome = 'H1206'
