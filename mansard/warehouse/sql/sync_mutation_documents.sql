WITH latest_files AS (
    SELECT * FROM mutation_lines WHERE source_file NOT IN (SELECT source_file FROM mutation_reissue)
    UNION ALL
    SELECT * FROM mutation_reissue),
earlier AS (FROM @document_items_of(mutation_lines)),
later AS (FROM @document_items_of(latest_files)),
differing AS ((FROM earlier EXCEPT FROM later) UNION ALL (FROM later EXCEPT FROM earlier))
SELECT if(count(item_no) = 0, 'delete', 'upsert') AS operation, id_mutation,
       min(sale_date) AS sale_date, max(valeur_fonciere) AS valeur_fonciere,
       count(DISTINCT parcel_no) AS n_parcels, count(item_no) AS n_items
FROM (SELECT DISTINCT id_mutation FROM differing) LEFT JOIN later USING (id_mutation)
GROUP BY id_mutation
