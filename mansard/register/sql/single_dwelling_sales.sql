SELECT * FROM @dwelling_sales_of(mutation_lines)
