WITH stored AS (FROM @dwelling_sales_of(mutation_lines)), reissued AS (FROM @dwelling_sales_of(mutation_reissue))
SELECT *, 'unchanged' AS merge_state FROM (FROM reissued INTERSECT FROM stored)
UNION ALL
SELECT *, if(id_mutation IN (SELECT id_mutation FROM stored), 'updated', 'inserted')
FROM (FROM reissued EXCEPT FROM stored)
UNION ALL
SELECT *, if(annee IN (SELECT @file_year(source_file) FROM mutation_reissue), 'withdrawn', 'unchanged')
FROM stored ANTI JOIN reissued USING (id_mutation)
