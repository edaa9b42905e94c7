SELECT * FROM social_programmes WHERE code_postal LIKE '75%'
