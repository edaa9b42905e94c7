SELECT id_programme, adresse, longitude, latitude FROM @clean_social_housing WHERE @is_located
