CASE WHEN $1[:5] = '75116' THEN '75116'
     WHEN regexp_full_match($1[:5], '[0-9]{5}') AND $1[:5] BETWEEN '75001' AND '75020' THEN '751' || $1[4:5] END
