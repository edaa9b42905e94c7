SELECT * REPLACE (
           @comma_number(valeur_fonciere) AS valeur_fonciere,
           @comma_number(surface_reelle_bati) AS surface_reelle_bati,
           @whole_comma_number(nombre_pieces_principales) AS nombre_pieces_principales,
           @comma_number(surface_terrain) AS surface_terrain,
           @comma_number(longitude) AS longitude,
           @comma_number(latitude) AS latitude),
       @file_year(source_file) AS annee,
       @comma_number(valeur_fonciere) / nullif(@comma_number(surface_reelle_bati), 0) AS prix_m2,
       code_postal AS code_arrondissement,
       @postal_district(code_postal) AS district,
       @day(date_mutation) AS sale_date
FROM @without_missing_words($1)
