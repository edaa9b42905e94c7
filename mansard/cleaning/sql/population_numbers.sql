SELECT com_arm_code, com_arm_pop_mun,
       @number(com_arm_pop_mun) AS as_number, @whole_number(com_arm_pop_mun) AS as_whole
FROM commune_populations
