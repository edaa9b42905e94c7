WITH codes AS (
    SELECT 'sales' AS dataset, code_arrondissement FROM @clean_sales
    UNION ALL SELECT 'social_housing', code_arrondissement FROM @clean_social_housing
    UNION ALL SELECT 'population', code_arrondissement FROM @clean_population
    UNION ALL SELECT 'income', code_arrondissement FROM @clean_income
    UNION ALL SELECT 'boundaries', code_arrondissement FROM @kept_features)
SELECT *, if(district IS NULL, NULL, count(DISTINCT dataset) OVER (PARTITION BY district)) AS n_datasets
FROM (
    SELECT *,
           if(dataset IN ('sales', 'social_housing'),
              @postal_district(code_arrondissement), @statistical_district(code_arrondissement)) AS district,
           count(*) AS n_rows
    FROM codes
    GROUP BY ALL)
