SELECT p.district, p.address_key,
       first(s.address_key ORDER BY levenshtein(p.address_key, s.address_key), s.address_key) AS matched_key,
       min(levenshtein(p.address_key, s.address_key))::BIGINT AS edit_distance,
       count(s.address_key) AS n_candidates
FROM @match_programme_addresses AS p
LEFT JOIN @sale_addresses AS s
  ON s.district = p.district AND split_part(s.address_key, ' ', 1) = split_part(p.address_key, ' ', 1)
 AND levenshtein(p.address_key, s.address_key) <= 2
WHERE p.n_sales = 0
GROUP BY ALL
