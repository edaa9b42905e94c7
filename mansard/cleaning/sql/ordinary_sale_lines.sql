SELECT * FROM mutation_lines WHERE nature_mutation = 'Vente'
