SELECT @statistical_district(code_arrondissement) AS district, annee, max(population) AS population
FROM @clean_population
WHERE district IS NOT NULL
GROUP BY ALL
