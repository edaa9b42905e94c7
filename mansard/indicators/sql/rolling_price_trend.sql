WITH sales AS (SELECT district, date_trunc('month', sale_date)::DATE AS sold, prix_m2
               FROM @district_sales WHERE sale_date IS NOT NULL),
calendar AS (SELECT district, unnest(generate_series(min(sold), max(sold), INTERVAL 1 MONTH))::DATE AS sale_month
             FROM sales GROUP BY district)
SELECT c.district, sale_month,
       count(*) FILTER (sold = sale_month) AS n_sales, median(prix_m2) FILTER (sold = sale_month) AS median_prix_m2,
       count(prix_m2) AS n_sales_12m, median(prix_m2) AS median_12m
FROM calendar AS c
LEFT JOIN sales AS s ON s.district = c.district AND date_diff('month', sold, sale_month) BETWEEN 0 AND 11
GROUP BY ALL
