SELECT district, annee, rooms, n_sales, n_rents, median_prix_m2, mean_rent,
       12 * mean_rent / median_prix_m2 AS gross_yield
FROM (SELECT district, annee, least(nombre_pieces_principales, 4) AS rooms,
             count(*) AS n_sales, median(prix_m2) AS median_prix_m2
      FROM @district_sales WHERE type_local = 'Appartement' AND nombre_pieces_principales >= 1 GROUP BY ALL)
JOIN (SELECT district, annee, nombre_pieces AS rooms, count(*) AS n_rents, avg(loyer_reference_m2) AS mean_rent
      FROM @district_rents WHERE type_location = 'non meublé' GROUP BY ALL) USING (district, annee, rooms)
