SELECT annee, outcome, count(*) AS n_lines, count(*) / sum(count(*)) OVER (PARTITION BY annee) AS line_share
FROM (SELECT @file_year(source_file) AS annee, @line_outcome AS outcome FROM mutation_lines)
GROUP BY annee, outcome
