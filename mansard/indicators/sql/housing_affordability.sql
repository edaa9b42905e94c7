SELECT district, annee, n_sales, district_income,
       dwelling_price / district_income AS years_of_income, district_income / m2_price AS m2_per_income
FROM (SELECT district, annee, count(*) AS n_sales, median(valeur_fonciere) AS dwelling_price,
             median(prix_m2) AS m2_price
      FROM @single_dwelling_sales GROUP BY ALL)
LEFT JOIN (SELECT district, median(revenu_median) AS district_income
           FROM @district_blocks WHERE revenu_median > 0 GROUP BY ALL) USING (district)
