SELECT *
FROM (SELECT @whole_comma_number(annee) AS annee, @whole_comma_number(id_quartier) AS id_quartier,
             @comma_number(ref) AS ref
      FROM rent_grid)
WHERE ref > 0 AND ref < 100
