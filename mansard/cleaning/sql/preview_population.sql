SELECT * FROM @clean_population
ORDER BY annee, code_arrondissement, nom_arrondissement NULLS LAST, population
LIMIT 5
