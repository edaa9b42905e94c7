WITH rejected AS (SELECT *, @line_outcome AS outcome FROM mutation_lines WHERE outcome <> 'kept'),
without_units AS (
    SELECT * REPLACE (
        regexp_replace(@trimmed(valeur_fonciere), '[\s\pZ]*(€|m²|m2)$', '') AS valeur_fonciere,
        regexp_replace(@trimmed(surface_reelle_bati), '[\s\pZ]*(€|m²|m2)$', '') AS surface_reelle_bati)
    FROM rejected),
respelt AS (
    SELECT * REPLACE (
        CASE lower(@trimmed(nature_mutation)) WHEN 'vente' THEN 'Vente' END AS nature_mutation,
        CASE lower(@trimmed(type_local)) WHEN 'appartement' THEN 'Appartement' WHEN 'maison' THEN 'Maison' END
            AS type_local,
        @bare_amount(valeur_fonciere) AS valeur_fonciere,
        @bare_amount(surface_reelle_bati) AS surface_reelle_bati)
    FROM without_units)
SELECT * EXCLUDE (id_parcelle, lot1_numero, source_file, district, sale_date, outcome), outcome AS rejected_as
FROM @kept_lines(respelt)
