SELECT file_name, feature_no,
       if(json_exists(feature, '$.properties.l_ar'), feature ->> '$.properties.l_ar', '') AS name
FROM @raw_features
