nullif(array_to_string(list_transform(
    regexp_extract_all(strip_accents($1), '[A-Za-z0-9]+'),
    lambda word: CASE upper(word) WHEN 'AVENUE' THEN 'AV' WHEN 'BOULEVARD' THEN 'BD' WHEN 'IMPASSE' THEN 'IMP'
                                  WHEN 'PLACE' THEN 'PL' WHEN 'ALLEE' THEN 'ALL' ELSE upper(word) END), ' '), '')
