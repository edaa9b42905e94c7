SELECT district, annee, count(*) AS n_sales,
       count(*) FILTER (rooms = 1) AS rooms_1, count(*) FILTER (rooms = 2) AS rooms_2,
       count(*) FILTER (rooms = 3) AS rooms_3, count(*) FILTER (rooms = 4) AS rooms_4,
       count(*) FILTER (rooms >= 5) AS rooms_5_plus, count(*) FILTER (rooms IS NULL OR rooms < 1) AS rooms_unknown,
       count(*) FILTER (type_local = 'Maison') / count(*) AS house_share, median(surface_reelle_bati) AS median_area
FROM (SELECT *, nombre_pieces_principales AS rooms FROM @district_sales)
GROUP BY ALL
