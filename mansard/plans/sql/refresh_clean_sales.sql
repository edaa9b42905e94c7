WITH latest_files AS (
    SELECT * FROM mutation_lines WHERE source_file NOT IN (SELECT source_file FROM mutation_reissue)
    UNION ALL
    SELECT * FROM mutation_reissue)
SELECT * EXCLUDE (id_parcelle, lot1_numero, source_file, district, sale_date) FROM @kept_lines(latest_files)
