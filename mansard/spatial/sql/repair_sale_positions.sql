WITH parcels AS (
    SELECT id_parcelle, longitude, latitude, count(DISTINCT id_mutation) AS votes
    FROM @typed_lines(mutation_lines)
    WHERE @is_located
    GROUP BY id_parcelle, longitude, latitude
    QUALIFY 2 * votes > sum(votes) OVER (PARTITION BY id_parcelle)),
judged AS (
    SELECT a.id_mutation, a.id_parcelle, a, b,
           CASE WHEN a.located AND b.votes IS NOT NULL AND @metres_from_a_to_b > 100 THEN 'moved'
                WHEN a.located THEN 'kept'
                WHEN b.votes IS NOT NULL THEN 'filled'
                ELSE 'unknown' END AS repair
    FROM (SELECT *, @is_located AS located FROM @single_dwelling_sales) AS a
    LEFT JOIN parcels AS b ON a.id_parcelle = b.id_parcelle)
SELECT id_mutation, id_parcelle, if(repair = 'kept', a.longitude, b.longitude) AS longitude,
       if(repair = 'kept', a.latitude, b.latitude) AS latitude, repair
FROM judged
