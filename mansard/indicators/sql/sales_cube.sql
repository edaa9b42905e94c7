SELECT district, annee, type_local, count(*) AS n_sales, sum(valeur_fonciere) AS total_value,
       sum(surface_reelle_bati) AS total_area, total_value / total_area AS weighted_prix_m2,
       median(prix_m2) AS median_prix_m2
FROM @single_dwelling_sales
GROUP BY CUBE (district, annee, type_local)
HAVING n_sales > 0
