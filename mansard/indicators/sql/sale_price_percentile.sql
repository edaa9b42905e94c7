SELECT id_mutation, district, annee, prix_m2,
       rank() OVER (ORDER BY prix_m2 DESC) AS city_rank,
       cume_dist() OVER (ORDER BY prix_m2) AS city_percentile,
       cume_dist() OVER (PARTITION BY district, annee ORDER BY prix_m2) AS district_percentile
FROM @single_dwelling_sales
