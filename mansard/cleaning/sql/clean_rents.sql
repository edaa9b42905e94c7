SELECT * EXCLUDE (geo_shape) FROM @kept_rents
