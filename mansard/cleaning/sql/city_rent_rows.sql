SELECT * FROM rent_grid WHERE lower(ville) = 'paris'
