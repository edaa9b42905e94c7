SELECT * RENAME (id_livraison AS id_programme, adresse_programme AS adresse, nb_logmt_total AS nb_logements_total,
                 nb_plai AS nb_logements_plai, nb_plus AS nb_logements_plus, nb_pluscd AS nb_logements_pluscd,
                 nb_pls AS nb_logements_pls, mode_real AS mode_realisation, arrdt AS arrondissement)
FROM social_programmes
