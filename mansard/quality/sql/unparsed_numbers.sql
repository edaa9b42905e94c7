SELECT table_name, column_name, regexp_replace(value, '[0-9]+', '9', 'g') AS value_form,
       count(*) AS n_values, min(value) AS example
FROM @all_raw_cells
WHERE value IS NOT NULL AND CASE
    WHEN column_name IN ('valeur_fonciere', 'surface_reelle_bati', 'surface_terrain', 'longitude', 'latitude',
                         'ref', 'max', 'min', 'dec_med21', 'dec_tp6021')
        THEN @comma_number(value) IS NULL
    WHEN column_name IN ('nombre_pieces_principales', 'id_zone', 'id_quartier', 'piece', 'code_grand_quartier')
         OR (table_name = 'rent_grid' AND column_name = 'annee')
        THEN @whole_comma_number(value) IS NULL
    WHEN column_name IN ('annee', 'nb_logmt_total', 'nb_plai', 'nb_plus', 'nb_pluscd', 'nb_pls',
                         'com_arm_pop_mun', 'geo_year')
        THEN @whole_number(value) IS NULL END
GROUP BY ALL
