SELECT district, address_key, n_programmes, n_units, coalesce(n_sales, 0) AS n_sales, mean_prix_m2
FROM (SELECT district, @address_key(adresse) AS address_key,
             count(*) AS n_programmes, sum(nb_logements_total)::BIGINT AS n_units
      FROM @district_programmes GROUP BY 1, 2)
LEFT JOIN @sale_addresses USING (district, address_key)
WHERE address_key IS NOT NULL
