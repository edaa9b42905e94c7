CASE WHEN regexp_full_match($1[:5], '[0-9]{5}') AND $1[:5] BETWEEN '75101' AND '75120' THEN $1[:5] END
