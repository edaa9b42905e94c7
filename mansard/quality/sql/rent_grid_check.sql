WITH rents AS (SELECT * FROM @clean_rents WHERE id_quartier IS NOT NULL),
cells AS (
    SELECT annee, id_quartier, nombre_pieces, epoque, type_location, count(DISTINCT loyer_reference_m2) AS n_rents
    FROM rents
    WHERE nombre_pieces IS NOT NULL AND epoque IS NOT NULL AND type_location IS NOT NULL
    GROUP BY ALL),
lost AS (
    SELECT * EXCLUDE (n_rents) REPLACE (annee + 1 AS annee) FROM cells
    EXCEPT
    SELECT * EXCLUDE (n_rents) FROM cells)
SELECT annee, id_quartier, n_rows, n_bad_bands,
       coalesce(n_cells, 0) AS n_cells, coalesce(n_conflicts, 0) AS n_conflicts, coalesce(n_lost, 0) AS n_lost
FROM (SELECT annee, id_quartier, count(*) AS n_rows,
             count(*) FILTER (loyer_reference_m2 < loyer_min_m2 OR loyer_reference_m2 > loyer_max_m2) AS n_bad_bands
      FROM rents GROUP BY ALL)
NATURAL LEFT JOIN (SELECT annee, id_quartier, count(*) AS n_cells, count(*) FILTER (n_rents > 1) AS n_conflicts
                   FROM cells GROUP BY ALL)
NATURAL LEFT JOIN (SELECT annee, id_quartier, count(*) AS n_lost FROM lost GROUP BY ALL)
