SELECT *, @statistical_district(code) AS district
FROM (SELECT *, code_quartier::VARCHAR AS code FROM @clean_rents)
WHERE district IS NOT NULL
