SELECT annee, date_trunc('month', sale_date)::DATE AS sale_month,
       CASE sign(year(sale_date) - annee)
            WHEN -1 THEN 'late' WHEN 1 THEN 'early' WHEN 0 THEN 'on_time' ELSE 'undated' END AS timing,
       count(*) AS n_lines, count(DISTINCT id_mutation) AS n_mutations
FROM @typed_lines(mutation_lines)
WHERE annee IS NOT NULL
GROUP BY ALL
