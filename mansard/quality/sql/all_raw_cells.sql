FROM @raw_cells(mutation_lines)
UNION ALL FROM @raw_cells(rent_grid)
UNION ALL FROM @raw_cells(social_programmes)
UNION ALL FROM @raw_cells(commune_populations)
UNION ALL FROM @raw_cells(block_incomes)
