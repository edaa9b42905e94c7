SELECT id_mutation, nearest.id_programme, nearest.distance_m
FROM (
    SELECT id_mutation,
           min({'distance_m': if(b.annee IS NULL, NULL, @metres_from_a_to_b), 'annee': b.annee,
                'has_id': id_programme IS NOT NULL, 'id_programme': id_programme}) AS nearest
    FROM (FROM @single_dwelling_sales WHERE @is_located) AS a
    LEFT JOIN (FROM @clean_social_housing WHERE @is_located) AS b ON b.annee <= a.annee
    GROUP BY id_mutation)
