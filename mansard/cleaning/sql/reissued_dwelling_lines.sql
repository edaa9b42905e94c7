SELECT * FROM mutation_reissue WHERE type_local IN ('Appartement', 'Maison')
