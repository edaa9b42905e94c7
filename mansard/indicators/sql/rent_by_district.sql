SELECT district, annee, nombre_pieces, count(*) AS n_rows, count(DISTINCT id_quartier) AS n_neighbourhoods,
       avg(loyer_reference_m2) AS mean_rent, min(loyer_reference_m2) AS lowest_rent,
       max(loyer_reference_m2) AS highest_rent,
       avg(loyer_reference_m2) FILTER (type_location = 'meublé')
           / avg(loyer_reference_m2) FILTER (type_location = 'non meublé') AS furnished_ratio
FROM @district_rents
GROUP BY ALL
