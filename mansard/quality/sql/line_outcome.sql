CASE WHEN @file_year(source_file) IS NULL THEN 'no_year'
     WHEN nature_mutation IS DISTINCT FROM 'Vente' THEN 'not_sale'
     WHEN type_local IS NULL OR type_local NOT IN ('Appartement', 'Maison') THEN 'not_dwelling'
     WHEN @comma_number(valeur_fonciere) IS NULL THEN 'no_price'
     WHEN @comma_number(surface_reelle_bati) IS NULL THEN 'no_area'
     WHEN @comma_number(valeur_fonciere) <= 0 OR @comma_number(surface_reelle_bati) <= 0 THEN 'not_positive'
     WHEN @comma_number(valeur_fonciere) / @comma_number(surface_reelle_bati) < 1000 THEN 'too_low'
     WHEN @comma_number(valeur_fonciere) / @comma_number(surface_reelle_bati) > 50000 THEN 'too_high'
     ELSE 'kept' END
