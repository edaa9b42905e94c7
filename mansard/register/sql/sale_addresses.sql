SELECT district, @address_key(address) AS address_key, count(*) AS n_sales, avg(prix_m2) AS mean_prix_m2
FROM (SELECT *, adresse_numero || ' ' || adresse_nom_voie AS address FROM @district_sales)
GROUP BY 1, 2
