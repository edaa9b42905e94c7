SELECT * EXCLUDE (geo_shape) FROM rent_grid
