WITH holdings AS (
    SELECT district,
           lead(sale_date) OVER (PARTITION BY id_parcelle, lot1_numero ORDER BY sale_date, id_mutation DESC) AS resold,
           floor(4 * ((coalesce(resold, max(sale_date) OVER ()) - sale_date) / 365.25))::BIGINT AS quarters_held
    FROM @single_dwelling_sales
    WHERE id_parcelle IS NOT NULL AND lot1_numero IS NOT NULL),
steps AS (
    SELECT district, step.quarters_held, count(*) AS n_at_risk,
           count(resold) FILTER (holdings.quarters_held = step.quarters_held) AS n_resold
    FROM (SELECT DISTINCT district, quarters_held FROM holdings) AS step
    JOIN holdings USING (district)
    WHERE holdings.quarters_held >= step.quarters_held
    GROUP BY ALL)
SELECT *, product(1 - n_resold / n_at_risk) OVER (PARTITION BY district ORDER BY quarters_held) AS share_still_held
FROM steps
