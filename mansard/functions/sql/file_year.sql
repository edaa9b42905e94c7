TRY_CAST(regexp_extract($1, '^dvf_paris_([0-9]{4})\.csv\.gz$', 1) AS BIGINT)
