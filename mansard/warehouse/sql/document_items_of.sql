WITH different AS (SELECT DISTINCT * FROM @without_missing_words($1))
SELECT id_mutation,
       min(sale_date) OVER (PARTITION BY id_mutation) AS sale_date,
       max(valeur_fonciere) OVER (PARTITION BY id_mutation) AS valeur_fonciere,
       dense_rank() OVER (PARTITION BY id_mutation ORDER BY id_parcelle) AS parcel_no,
       id_parcelle,
       row_number() OVER (
           PARTITION BY id_mutation, id_parcelle
           ORDER BY lot1_numero, type_local, surface_reelle_bati, surface_terrain, nombre_pieces_principales
       ) AS item_no,
       lot1_numero, type_local, surface_reelle_bati, surface_terrain, nombre_pieces_principales
FROM @typed_lines(different)
WHERE annee IS NOT NULL AND id_mutation IS NOT NULL
