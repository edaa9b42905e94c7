SELECT district, row_number() OVER (PARTITION BY district ORDER BY median_prix_m2 DESC, street) AS street_rank,
       street, n_sales, median_prix_m2
FROM (SELECT district, trim(regexp_replace(upper(adresse_nom_voie), '[\s\v]+', ' ', 'g'), ' ') AS street,
             count(*) AS n_sales, median(prix_m2) AS median_prix_m2
      FROM @district_sales GROUP BY ALL)
WHERE street <> '' AND n_sales >= 10
QUALIFY street_rank <= 5
