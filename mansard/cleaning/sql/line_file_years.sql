SELECT id_mutation, source_file, @file_year(source_file) AS annee FROM mutation_lines
