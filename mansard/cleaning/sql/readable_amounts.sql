SELECT * FROM @line_amounts WHERE valeur_fonciere IS NOT NULL AND surface_reelle_bati IS NOT NULL
