SELECT * EXCLUDE (geo_shape, geo_point_2d) FROM rent_grid
