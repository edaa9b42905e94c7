WITH yearly AS (
    SELECT id_quartier, nombre_pieces, epoque, type_location, annee, max(loyer_reference_m2) AS rent
    FROM @clean_rents
    WHERE id_quartier IS NOT NULL AND nombre_pieces IS NOT NULL AND epoque IS NOT NULL AND type_location IS NOT NULL
    GROUP BY ALL),
islands AS (
    SELECT *, annee - row_number() OVER (
               PARTITION BY id_quartier, nombre_pieces, epoque, type_location, rent ORDER BY annee) AS island
    FROM yearly),
runs AS (SELECT * EXCLUDE (annee), min(annee) AS valid_from, max(annee) AS valid_to FROM islands GROUP BY ALL)
SELECT id_quartier, nombre_pieces, epoque, type_location,
       row_number() OVER (
           PARTITION BY id_quartier, nombre_pieces, epoque, type_location ORDER BY valid_from) AS version_no,
       valid_from, valid_to, rent AS loyer_reference_m2, valid_to = max(valid_to) OVER () AS is_current
FROM runs
