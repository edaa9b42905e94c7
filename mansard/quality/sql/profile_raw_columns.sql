SELECT table_name, column_name, count(*) FILTER (is_real) AS n_rows, n_rows - count(value) AS n_missing,
       count(DISTINCT value) AS n_distinct, max(length(value)) AS max_length,
       count(number) AS n_numbers, min(number) AS min_number, max(number) AS max_number
FROM (SELECT *, @comma_number(value) AS number FROM @all_raw_cells)
GROUP BY ALL
