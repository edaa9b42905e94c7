SELECT * EXCLUDE (id_parcelle, lot1_numero, source_file) FROM mutation_lines
