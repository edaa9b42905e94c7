SELECT * FROM mutation_lines UNION ALL BY NAME SELECT *, true AS reissued FROM mutation_reissue
