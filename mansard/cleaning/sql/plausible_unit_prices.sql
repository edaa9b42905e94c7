SELECT * FROM @line_unit_prices WHERE prix_m2 BETWEEN 1000 AND 50000
