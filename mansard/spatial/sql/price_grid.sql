SELECT floor(longitude * 256)::BIGINT AS cell_x, floor(latitude * 512)::BIGINT AS cell_y,
       count(*) AS n_sales, avg(prix_m2) AS mean_prix_m2, median(prix_m2) AS median_prix_m2
FROM @clean_sales
WHERE @is_located
GROUP BY ALL
