SELECT * FROM mutation_lines WHERE type_local IN ('Appartement', 'Maison')
