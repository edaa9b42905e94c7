SELECT adresse_nom_voie AS street, count(*) AS approx_lines, (sum(count(*)) OVER ())::BIGINT AS n_total
FROM @without_missing_words(mutation_lines)
WHERE street IS NOT NULL
GROUP BY street
QUALIFY approx_lines >= 0.0045 * n_total
