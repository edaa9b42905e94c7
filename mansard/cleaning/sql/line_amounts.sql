SELECT id_mutation, valeur_fonciere, surface_reelle_bati FROM @typed_lines(mutation_lines)
