WITH later AS (FROM @without_missing_words(mutation_reissue) WHERE source_file IS NOT NULL),
earlier AS (FROM @without_missing_words(mutation_lines) WHERE source_file IN (SELECT source_file FROM later)),
tagged AS (
    SELECT 'old' AS tag, * FROM earlier
    UNION ALL SELECT 'new', * FROM later
    UNION ALL SELECT 'added', * FROM (FROM later EXCEPT ALL FROM earlier)
    UNION ALL SELECT 'removed', * FROM (FROM earlier EXCEPT ALL FROM later))
SELECT source_file, id_mutation,
       CASE WHEN n_old = 0 THEN 'added' WHEN n_new = 0 THEN 'removed' ELSE 'changed' END AS change_kind,
       n_old, n_new, n_added, n_removed
FROM (SELECT source_file, id_mutation,
             count(*) FILTER (tag = 'old') AS n_old, count(*) FILTER (tag = 'new') AS n_new,
             count(*) FILTER (tag = 'added') AS n_added, count(*) FILTER (tag = 'removed') AS n_removed
      FROM tagged GROUP BY ALL)
WHERE n_added > 0 OR n_removed > 0
