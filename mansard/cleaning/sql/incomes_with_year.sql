SELECT *, 2021::BIGINT AS annee FROM block_incomes
