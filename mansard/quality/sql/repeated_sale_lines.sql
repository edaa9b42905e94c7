SELECT source_file, id_mutation, sum(copies)::BIGINT AS n_lines, count(*) AS n_distinct_lines,
       max(copies) AS max_copies
FROM (SELECT *, count(*) AS copies FROM @without_missing_words(mutation_lines) GROUP BY ALL)
GROUP BY ALL
HAVING max_copies > 1
