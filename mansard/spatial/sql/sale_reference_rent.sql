WITH outlines AS (SELECT DISTINCT id_quartier AS label, geo_shape AS geometry FROM @kept_rents WHERE label IS NOT NULL),
shapes AS (FROM @only_shapes(outlines)),
lets AS (SELECT id_quartier AS label, annee, nombre_pieces AS rooms, avg(loyer_reference_m2) AS rent_m2
         FROM @kept_rents WHERE type_location = 'non meublé' GROUP BY ALL)
SELECT id_mutation, label AS id_quartier, rent_m2, rent_m2 * surface_reelle_bati AS monthly_rent,
       12 * monthly_rent / valeur_fonciere AS gross_yield
FROM (SELECT *, if(nombre_pieces_principales > 4, 4, nombre_pieces_principales) AS rooms FROM @single_dwelling_sales)
LEFT JOIN @least_shape_at_sales(shapes) USING (longitude, latitude)
LEFT JOIN lets USING (label, annee, rooms)
