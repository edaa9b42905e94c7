SELECT * FROM @document_items_of(mutation_lines)
