SELECT com_arm_code AS code_arrondissement, com_arm_name AS nom_arrondissement,
       @whole_number(com_arm_pop_mun) AS population, @whole_number(geo_year) AS annee
FROM @without_missing_words(commune_populations)
WHERE com_arm_code LIKE '751%' AND population IS NOT NULL AND annee IS NOT NULL
