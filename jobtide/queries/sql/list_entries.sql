-- The entries of the four archived lists.
SELECT 'metier' AS dimension, * FROM occupation_list
UNION ALL BY NAME SELECT 'secteur' AS dimension, * FROM industry_list
UNION ALL BY NAME SELECT 'type_contrat' AS dimension, * FROM contract_list
UNION ALL BY NAME SELECT 'commune' AS dimension, * FROM commune_list
