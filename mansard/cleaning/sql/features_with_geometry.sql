SELECT file_name, feature_no, geometry ->> '$.type' AS geometry_type FROM @kept_features
