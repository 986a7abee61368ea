-- The stored table for dashboards: each agency offer with the labels of its codes.
-- uses: agency_load, dimensions_build, communes
SELECT run_date, code_rome, m.libelle AS metier, code_naf, s.libelle AS secteur, code_contrat, t.libelle AS contrat,
       code_commune, ville, c.code_postal, c.code_departement, intitule, nom_entreprise, date_creation
FROM agency_load
JOIN communes c USING (code_commune)
LEFT JOIN dimensions_build m ON m.dimension = 'metier' AND m.code = code_rome
LEFT JOIN dimensions_build s ON s.dimension = 'secteur' AND s.code = code_naf
LEFT JOIN dimensions_build t ON t.dimension = 'type_contrat' AND t.code = code_contrat
