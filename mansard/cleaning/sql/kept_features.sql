SELECT file_name, feature_no,
       if(json_exists(feature, '$.properties.c_arinsee'), @trimmed_code, '') AS code_arrondissement,
       if(json_exists(feature, '$.properties.l_ar'), feature ->> '$.properties.l_ar', '') AS nom_arrondissement,
       feature ->> '$.geometry' AS geometry
FROM @raw_features
WHERE json_type(feature, '$.geometry') <> 'NULL'
