SELECT DISTINCT porte,
       CASE WHEN lower(trim(porte)) IN ('1', '01', 'micro empresa') THEN 'ME'
            WHEN lower(trim(porte)) IN ('3', '03', 'empresa de pequeno porte') THEN 'EPP'
            ELSE 'DEMAIS' END AS size_class
FROM companies
