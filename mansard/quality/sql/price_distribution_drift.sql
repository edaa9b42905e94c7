WITH shares AS (
    SELECT DISTINCT district, annee, prix_m2,
           cume_dist() OVER (PARTITION BY district, annee ORDER BY prix_m2) AS share,
           count(*) OVER (PARTITION BY district, annee) AS n
    FROM @district_sales),
aligned AS (
    SELECT district, annee, prix_m2, share AS this_share, n AS n_this FROM shares
    UNION ALL BY NAME
    SELECT district, annee + 1 AS annee, prix_m2, share AS last_share, n AS n_last FROM shares),
gaps AS (
    SELECT *, abs(coalesce(max(this_share) OVER so_far, 0) - coalesce(max(last_share) OVER so_far, 0)) AS gap
    FROM aligned
    WINDOW so_far AS (PARTITION BY district, annee ORDER BY prix_m2))
SELECT district, annee, max(n_this) AS n_sales, max(n_last) AS n_previous, max(gap) AS ks_distance
FROM gaps
GROUP BY ALL
HAVING n_sales > 0 AND n_previous > 0
