SELECT file_name, generate_subscripts(features, 1)::BIGINT AS feature_no, unnest(features) AS feature
FROM (SELECT file_name, CASE WHEN json_valid(file_text) THEN file_text -> '$.features[*]' END AS features
      FROM boundary_files)
