SELECT * FROM @clean_social_housing ORDER BY annee, code_arrondissement
