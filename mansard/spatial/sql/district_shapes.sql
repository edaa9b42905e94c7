WITH features AS (SELECT *, @statistical_district(code_arrondissement) AS district FROM @kept_features)
SELECT district, nom_arrondissement AS district_name, shape
FROM @only_shapes(features)
WHERE district IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY district ORDER BY file_name, feature_no) = 1
