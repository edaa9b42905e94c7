SELECT * FROM @kept_lines(mutation_lines) WHERE district IS NOT NULL
