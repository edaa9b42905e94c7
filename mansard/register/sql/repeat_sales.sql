SELECT id_mutation, lag(id_mutation) OVER history AS previous_id, id_parcelle, lot1_numero, district,
       lag(sale_date) OVER history AS previous_date, sale_date,
       (sale_date - lag(sale_date) OVER history)::BIGINT AS days_held,
       valeur_fonciere / lag(valeur_fonciere) OVER history AS price_ratio
FROM @single_dwelling_sales
WHERE id_parcelle IS NOT NULL AND lot1_numero IS NOT NULL
WINDOW history AS (PARTITION BY id_parcelle, lot1_numero ORDER BY sale_date, id_mutation)
QUALIFY previous_id IS NOT NULL
