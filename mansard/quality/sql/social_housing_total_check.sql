SELECT id_programme, annee, code_arrondissement, nb_logements_total,
       coalesce(list_sum(classes), 0)::BIGINT AS class_sum, nb_logements_total - class_sum AS gap,
       CASE WHEN nb_logements_total <= 0 THEN 'not_positive'
            WHEN gap <> 0 AND list_count(classes) < 4 THEN 'incomplete'
            WHEN gap <> 0 THEN 'mismatch' END AS problem
FROM (SELECT *, [nb_logements_plai, nb_logements_plus, nb_logements_pluscd, nb_logements_pls] AS classes
      FROM @clean_social_housing)
WHERE problem IS NOT NULL
