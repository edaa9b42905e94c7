SELECT id_livraison, geo_point_2d, @number(north) AS latitude, @number(east) AS longitude
FROM (SELECT *, string_split(geo_point_2d, ',') AS parts,
             if(len(parts) = 2, parts[1], NULL) AS north, if(len(parts) = 2, parts[2], NULL) AS east
      FROM social_programmes)
