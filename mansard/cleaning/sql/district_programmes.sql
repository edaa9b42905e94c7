SELECT *, @postal_district(code_postal) AS district FROM @clean_social_housing WHERE district IS NOT NULL
