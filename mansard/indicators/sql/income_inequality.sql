WITH blocks AS (SELECT unnest([district, 'city']) AS area, revenu_median, taux_pauvrete
                FROM @district_blocks WHERE revenu_median > 0),
gaps AS (SELECT area, avg(abs(a.revenu_median - b.revenu_median)) AS mean_gap
         FROM blocks AS a JOIN blocks AS b USING (area) GROUP BY area)
SELECT nullif(area, 'city') AS district, count(*) AS n_blocks, median(revenu_median) AS median_income,
       quantile_cont(revenu_median, 0.9) / quantile_cont(revenu_median, 0.1) AS decile_ratio,
       max(mean_gap) / 2 / avg(revenu_median) AS gini, avg(taux_pauvrete) AS mean_poverty_rate
FROM blocks JOIN gaps USING (area)
GROUP BY area
