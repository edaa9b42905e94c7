SELECT iris AS code_iris, @comma_number(dec_med21) AS revenu_median, @comma_number(dec_tp6021) AS taux_pauvrete,
       iris[:5] AS code_arrondissement, 2021::BIGINT AS annee
FROM block_incomes
WHERE iris LIKE '751%' AND revenu_median IS NOT NULL
