CASE WHEN regexp_full_match($1, '[\s\v]*[+-]?([0-9]+[.,]?[0-9]*|[.,][0-9]+)([eE][+-]?[0-9]+)?[\s\v]*')
      AND isfinite(TRY_CAST(replace($1, ',', '.') AS DOUBLE))
     THEN TRY_CAST(replace($1, ',', '.') AS DOUBLE) END
