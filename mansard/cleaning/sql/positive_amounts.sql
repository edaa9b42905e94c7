SELECT * FROM @line_amounts WHERE valeur_fonciere > 0 AND surface_reelle_bati > 0
