SELECT * EXCLUDE (north, east), @number(north) AS latitude, @number(east) AS longitude
FROM (
    SELECT *,
           regexp_extract(geo_point_2d, '^([^,]*),([^,]*)$', 1) AS north,
           regexp_extract(geo_point_2d, '^([^,]*),([^,]*)$', 2) AS east
    FROM @without_missing_words($1))
