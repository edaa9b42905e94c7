WITH shapes AS (SELECT district AS label, shape FROM @district_shapes)
SELECT id_mutation, district, label AS shape_district,
       CASE WHEN @is_located IS NOT TRUE THEN 'unlocated' WHEN label IS NULL THEN 'outside'
            WHEN label = district THEN 'match' ELSE 'mismatch' END AS verdict
FROM @single_dwelling_sales
LEFT JOIN @least_shape_at_sales(shapes) USING (longitude, latitude)
