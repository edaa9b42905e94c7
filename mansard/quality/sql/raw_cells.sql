-- One further row that is not real keeps the columns of an empty table in the list.
SELECT '$1' AS table_name, column_name, value, is_real
FROM (SELECT *, true AS is_real FROM @without_missing_words($1) UNION ALL BY NAME SELECT false AS is_real)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (is_real))))
