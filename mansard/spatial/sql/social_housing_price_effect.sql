WITH sales AS (
    SELECT longitude, latitude, year(sale_date) AS sold, ln(prix_m2) AS level
    FROM @single_dwelling_sales
    WHERE @is_located
), sites AS (
    SELECT DISTINCT annee, longitude, latitude
    FROM @clean_social_housing
    WHERE @is_located AND annee > (SELECT min(sold) FROM sales) AND annee < (SELECT max(sold) FROM sales)
), around AS (
    SELECT a.*, level, sold < annee AS earlier, sold > annee AS later, @metres_from_a_to_b <= 100 AS near
    FROM sites AS a LEFT JOIN sales AS b ON @metres_from_a_to_b <= 200
)
SELECT annee, longitude, latitude,
       count(*) FILTER (near AND earlier) AS n_near_before,
       count(*) FILTER (near AND later) AS n_near_after,
       count(*) FILTER (NOT near AND earlier) AS n_ring_before,
       count(*) FILTER (NOT near AND later) AS n_ring_after,
       exp(avg(level) FILTER (near AND later) - avg(level) FILTER (near AND earlier)) AS near_ratio,
       exp(avg(level) FILTER (NOT near AND later) - avg(level) FILTER (NOT near AND earlier)) AS ring_ratio,
       near_ratio / ring_ratio AS effect_ratio
FROM around
GROUP BY annee, longitude, latitude
