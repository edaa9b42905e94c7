SELECT label, polygon, ring_no, ring[i][1] AS x1, ring[i][2] AS y1, ring[i + 1][1] AS x2, ring[i + 1][2] AS y2
FROM (SELECT *, unnest(range(1, len(ring))) AS i
      FROM (SELECT label, hash(rings) AS polygon, generate_subscripts(rings, 1) AS ring_no, unnest(rings) AS ring
            FROM (SELECT DISTINCT label, unnest(shape) AS rings FROM $1)))
