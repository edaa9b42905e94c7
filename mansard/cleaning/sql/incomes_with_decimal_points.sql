SELECT iris, replace(dec_med21, ',', '.') AS dec_med21, replace(dec_tp6021, ',', '.') AS dec_tp6021
FROM block_incomes
