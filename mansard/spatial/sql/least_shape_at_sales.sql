SELECT longitude, latitude, min(label) AS label
FROM (
    SELECT longitude, latitude, label, polygon
    FROM (SELECT longitude, latitude, label, polygon, ring_no
          FROM (SELECT DISTINCT longitude, latitude FROM @single_dwelling_sales WHERE @is_located)
          JOIN @shape_edges($1) ON least(y1, y2) <= latitude AND latitude < greatest(y1, y2)
          WHERE longitude < x1 + (x2 - x1) * (latitude - y1) / nullif(y2 - y1, 0)
          GROUP BY longitude, latitude, label, polygon, ring_no
          HAVING count(*) % 2 = 1)
    GROUP BY longitude, latitude, label, polygon
    HAVING max(ring_no) = 1)
GROUP BY ALL
