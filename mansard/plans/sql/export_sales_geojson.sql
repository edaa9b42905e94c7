SELECT annee, district, count(*) AS n_features,
       min(longitude) AS west, min(latitude) AS south, max(longitude) AS east, max(latitude) AS north,
       avg(prix_m2) AS mean_prix_m2, count(*) - count(adresse_nom_voie) AS n_null_streets
FROM @district_sales
WHERE @is_located
GROUP BY ALL
