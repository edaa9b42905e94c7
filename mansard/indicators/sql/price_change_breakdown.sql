WITH years AS (SELECT district, annee, count(*) AS n, avg(prix_m2) AS price FROM @district_sales GROUP BY ALL),
kinds AS (
    SELECT district, annee, type_local, greatest(0, least(coalesce(nombre_pieces_principales, 0), 4)) AS rooms,
           count(*) / any_value(n) AS share, avg(prix_m2) AS price
    FROM @district_sales JOIN years USING (district, annee)
    GROUP BY ALL),
like_for_like AS (
    SELECT district, later.annee, sum((later.share + earlier.share) / 2 * (later.price - earlier.price)) AS gain
    FROM kinds AS later JOIN kinds AS earlier USING (district, type_local, rooms)
    WHERE later.annee = earlier.annee + 1
    GROUP BY ALL)
SELECT later.district, later.annee, earlier.price AS previous_prix_m2, later.price AS mean_prix_m2,
       coalesce(gain, 0) AS price_effect, later.price - earlier.price - price_effect AS mix_effect
FROM years AS later
LEFT JOIN like_for_like USING (district, annee)
JOIN years AS earlier ON earlier.district = later.district AND earlier.annee = later.annee - 1
