SELECT *
FROM (
    SELECT id_livraison AS id_programme, adresse_programme AS adresse, code_postal, ville,
           @whole_number(annee) AS annee,
           @whole_number(nb_logmt_total) AS nb_logements_total,
           @whole_number(nb_plai) AS nb_logements_plai,
           @whole_number(nb_plus) AS nb_logements_plus,
           @whole_number(nb_pluscd) AS nb_logements_pluscd,
           @whole_number(nb_pls) AS nb_logements_pls,
           mode_real AS mode_realisation, arrdt AS arrondissement, nature_programme,
           code_postal[:5] AS code_arrondissement, latitude, longitude
    FROM @with_point(social_programmes))
WHERE code_postal LIKE '75%' AND annee IS NOT NULL AND nb_logements_total IS NOT NULL
