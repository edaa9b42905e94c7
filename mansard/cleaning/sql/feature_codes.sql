SELECT file_name, feature_no, @trimmed_code AS code FROM @raw_features
