SELECT *, valeur_fonciere / nullif(surface_reelle_bati, 0) AS prix_m2 FROM @line_amounts
