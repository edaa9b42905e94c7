SELECT * EXCLUDE (id_parcelle, lot1_numero, source_file, district, sale_date) FROM @kept_lines(mutation_lines)
