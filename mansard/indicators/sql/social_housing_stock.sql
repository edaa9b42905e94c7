WITH funded AS (
    SELECT district, annee, count(*) AS n_programmes, sum(nb_logements_total)::BIGINT AS n_units,
           coalesce(sum(nb_logements_plai), 0)::BIGINT AS n_plai,
           coalesce(sum(nb_logements_plus), 0)::BIGINT AS n_plus,
           coalesce(sum(nb_logements_pluscd), 0)::BIGINT AS n_pluscd,
           coalesce(sum(nb_logements_pls), 0)::BIGINT AS n_pls,
           (sum(sum(nb_logements_total)) OVER (PARTITION BY district ORDER BY annee))::BIGINT AS cumulative_units
    FROM @district_programmes
    GROUP BY district, annee)
SELECT f.*, p.annee AS population_year, population,
       if(population > 0, 1000 * cumulative_units::DOUBLE / population, NULL) AS units_per_1000
FROM funded AS f
ASOF LEFT JOIN @yearly_population AS p ON p.district = f.district AND p.annee <= f.annee
