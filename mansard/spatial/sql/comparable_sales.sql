WITH sales AS MATERIALIZED (FROM @single_dwelling_sales WHERE @is_located),
best AS (
    SELECT a.id_mutation,
           min({'distance_m': round(@metres_from_a_to_b)::BIGINT, 'age': a.sale_date - b.sale_date,
                'id': b.id_mutation, 'prix_m2': b.prix_m2}, 5) AS five
    FROM sales AS a
    JOIN sales AS b ON b.type_local = a.type_local AND a.sale_date - b.sale_date BETWEEN 1 AND 365
    GROUP BY a.id_mutation)
SELECT id_mutation, comparable_no, found.id AS comparable_id, found.distance_m, found.prix_m2 AS comparable_prix_m2
FROM (SELECT id_mutation, generate_subscripts(five, 1)::BIGINT AS comparable_no, unnest(five) AS found FROM best)
