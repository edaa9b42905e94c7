SELECT *, @statistical_district(code_iris) AS district FROM @clean_income WHERE district IS NOT NULL
