WITH sole_dwellings AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM @without_missing_words($1))
    WHERE @file_year(source_file) IS NOT NULL AND id_mutation IS NOT NULL AND type_local IN ('Appartement', 'Maison')
    QUALIFY count(*) OVER (PARTITION BY id_mutation) = 1)
SELECT id_mutation, sale_date, annee, district, id_parcelle, lot1_numero, type_local, valeur_fonciere,
       surface_reelle_bati, nombre_pieces_principales, prix_m2, longitude, latitude
FROM @kept_lines(sole_dwellings)
WHERE sale_date IS NOT NULL AND district IS NOT NULL
