CASE WHEN regexp_full_match($1, '(19|20|21)[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST($1 AS DATE) END
