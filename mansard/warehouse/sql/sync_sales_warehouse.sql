SELECT id_mutation, annee, valeur_fonciere, surface_reelle_bati, surface_terrain, prix_m2, longitude, latitude,
       code_commune, nom_commune, code_postal, adresse_nom_voie, adresse_numero,
       type_local, nombre_pieces_principales, sale_date, sum(n)::BIGINT AS n_change
FROM (SELECT *, @day(date_mutation) AS sale_date
      FROM (SELECT *, -1 AS n FROM @clean_sales UNION ALL BY NAME SELECT *, 1 AS n FROM @refresh_clean_sales))
GROUP BY ALL
HAVING n_change != 0
