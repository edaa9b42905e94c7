SELECT *
FROM (SELECT *, CASE WHEN NOT json_valid(geometry) THEN NULL
                     WHEN (geometry ->> '$.type') = 'Polygon'
                         THEN [TRY_CAST(geometry -> '$.coordinates' AS DOUBLE[][][])]
                     WHEN (geometry ->> '$.type') = 'MultiPolygon'
                         THEN TRY_CAST(geometry -> '$.coordinates' AS DOUBLE[][][][]) END AS shape
      FROM $1)
WHERE list_bool_and(list_transform(flatten(shape), lambda ring: len(ring) >= 4 AND ring[1] = ring[-1]))
