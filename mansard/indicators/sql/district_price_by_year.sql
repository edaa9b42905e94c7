WITH years AS (
    SELECT district, annee, count(*) AS n_sales, avg(prix_m2) AS mean_prix_m2,
           quantile_cont(prix_m2, 0.25) AS q1_prix_m2, median(prix_m2) AS median_prix_m2,
           quantile_cont(prix_m2, 0.75) AS q3_prix_m2
    FROM @district_sales
    GROUP BY ALL)
SELECT y.*, y.median_prix_m2 / earlier.median_prix_m2 AS yearly_ratio,
       rank() OVER (PARTITION BY y.annee ORDER BY y.median_prix_m2 DESC) AS price_rank
FROM years AS y
LEFT JOIN years AS earlier ON earlier.district = y.district AND earlier.annee = y.annee - 1
