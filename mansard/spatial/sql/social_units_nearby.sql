SELECT id_mutation, prix_m2, count(b.latitude) AS n_programmes,
       coalesce(sum(nb_logements_total), 0)::BIGINT AS n_units
FROM (FROM @single_dwelling_sales WHERE @is_located) AS a
LEFT JOIN (FROM @clean_social_housing WHERE @is_located) AS b ON @metres_from_a_to_b <= 100
GROUP BY ALL
