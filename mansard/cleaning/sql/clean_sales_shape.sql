SELECT count(*) AS n_rows, 18::BIGINT AS n_columns FROM @clean_sales
