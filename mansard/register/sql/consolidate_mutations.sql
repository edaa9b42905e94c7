WITH different AS (SELECT DISTINCT * FROM @without_missing_words(mutation_lines))
SELECT *, valeur_fonciere / dwelling_area AS prix_m2
FROM (
    SELECT id_mutation, min(sale_date) AS sale_date, max(valeur_fonciere) AS valeur_fonciere,
           count(*) AS n_lines, count(DISTINCT id_parcelle) AS n_parcels, count(*) FILTER (dwelling) AS n_dwellings,
           CASE WHEN n_dwellings = count(*) FILTER (dwelling AND surface_reelle_bati > 0)
                THEN sum(surface_reelle_bati) FILTER (dwelling) END AS dwelling_area
    FROM (SELECT *, type_local IN ('Appartement', 'Maison') AS dwelling FROM @typed_lines(different))
    WHERE annee IS NOT NULL AND id_mutation IS NOT NULL
    GROUP BY id_mutation)
