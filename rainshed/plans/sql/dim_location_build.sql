SELECT * FROM village_names LEFT JOIN village_profiles USING (adm4)
