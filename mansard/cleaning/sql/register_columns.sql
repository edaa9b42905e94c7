WITH filled AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM mutation_lines) ON COLUMNS(*) INTO NAME name VALUE n_filled)
SELECT cid::BIGINT + 1 AS column_no, name AS column_name, n_filled
FROM pragma_table_info('mutation_lines') JOIN filled USING (name)
