SELECT *
FROM (
    SELECT @whole_comma_number(annee) AS annee,
           @whole_comma_number(id_zone) AS id_zone,
           @whole_comma_number(id_quartier) AS id_quartier,
           nom_quartier,
           @whole_comma_number(piece) AS nombre_pieces,
           epoque,
           meuble_txt AS type_location,
           @comma_number(ref) AS loyer_reference_m2,
           @comma_number(max) AS loyer_max_m2,
           @comma_number(min) AS loyer_min_m2,
           ville,
           @whole_comma_number(code_grand_quartier) AS code_quartier,
           latitude, longitude, geo_shape
    FROM @with_point(rent_grid))
WHERE lower(ville) = 'paris' AND annee IS NOT NULL AND loyer_max_m2 IS NOT NULL AND loyer_min_m2 IS NOT NULL
  AND loyer_reference_m2 > 0 AND loyer_reference_m2 < 100
