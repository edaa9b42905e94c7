SELECT iris, iris[:5] AS town_code FROM block_incomes
