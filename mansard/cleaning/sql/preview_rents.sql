SELECT row_number() OVER () AS row_no, * FROM (SELECT * FROM @clean_rents ORDER BY ALL NULLS LAST LIMIT 5)
