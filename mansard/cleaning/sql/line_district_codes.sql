SELECT id_mutation, code_postal, code_postal AS code_arrondissement FROM mutation_lines
