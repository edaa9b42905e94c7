-- By partialling out: the area's slope is fitted on what time leaves unexplained, and then time's slope.
WITH terms AS (
    SELECT district, ln(valeur_fonciere) AS y, ln(surface_reelle_bati / 50) AS x,
           (sale_date - DATE '2021-01-01') / 365.25::DOUBLE AS t
    FROM @single_dwelling_sales),
detrended AS (
    SELECT *, y - regr_slope(y, t) OVER own * t AS y_left, x - regr_slope(x, t) OVER own * t AS x_left
    FROM terms WINDOW own AS (PARTITION BY district)),
with_area AS (
    SELECT *, CASE WHEN count(*) OVER own >= 10 AND min(t) OVER own < max(t) OVER own
                    AND max(x_left) OVER own - min(x_left) OVER own > 1e-9
                   THEN regr_slope(y_left, x_left) OVER own END AS b
    FROM detrended WINDOW own AS (PARTITION BY district)),
fitted AS (SELECT *, regr_slope(y - b * x, t) OVER (PARTITION BY district) AS c FROM with_area)
SELECT district, count(*) AS n_sales, exp(avg(y - b * x - c * t)) AS base_price, max(b) AS area_elasticity,
       exp(max(c)) AS yearly_factor, 1 - var_pop(y - b * x - c * t) / nullif(var_pop(y), 0) AS r_squared
FROM fitted
GROUP BY district
