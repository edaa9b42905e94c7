WITH grid AS (SELECT code::VARCHAR AS district, unnest(range(2021, 2025)) AS annee FROM range(75101, 75121) AS t(code))
SELECT district, annee, district_name, coalesce(n_sales, 0) AS n_sales, median_prix_m2, mean_rent,
       (SELECT coalesce(sum(nb_logements_total), 0)::BIGINT FROM @district_programmes AS p
        WHERE p.district = grid.district AND p.annee <= grid.annee) AS social_units,
       (SELECT arg_max(population, p.annee) FROM @yearly_population AS p
        WHERE p.district = grid.district AND p.annee <= grid.annee) AS population,
       district_income
FROM grid
LEFT JOIN @district_shapes USING (district)
LEFT JOIN (SELECT district, annee, count(*) AS n_sales, median(prix_m2) AS median_prix_m2
           FROM @district_sales GROUP BY ALL) USING (district, annee)
LEFT JOIN (SELECT district, annee, avg(loyer_reference_m2) AS mean_rent
           FROM @district_rents GROUP BY ALL) USING (district, annee)
LEFT JOIN (SELECT district, median(revenu_median) AS district_income
           FROM @district_blocks GROUP BY ALL) USING (district)
