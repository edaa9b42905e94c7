SELECT *
FROM @typed_lines($1)
WHERE annee IS NOT NULL AND nature_mutation = 'Vente' AND type_local IN ('Appartement', 'Maison')
  AND valeur_fonciere > 0 AND surface_reelle_bati > 0 AND prix_m2 BETWEEN 1000 AND 50000
