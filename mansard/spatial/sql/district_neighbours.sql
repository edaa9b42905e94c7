WITH shapes AS (SELECT district AS label, shape FROM @district_shapes),
segments AS (SELECT DISTINCT label, list_sort([[x1, y1], [x2, y2]]) AS ends
             FROM @shape_edges(shapes) WHERE x1 <> x2 OR y1 <> y2),
prices AS (SELECT district AS label, median(prix_m2) AS price FROM @district_sales GROUP BY ALL),
priced AS (FROM segments LEFT JOIN prices USING (label))
SELECT a.label AS district, b.label AS neighbour, count(*) AS n_segments, max(a.price / b.price) AS price_ratio
FROM priced AS a JOIN priced AS b ON a.ends = b.ends AND a.label <> b.label
GROUP BY ALL
