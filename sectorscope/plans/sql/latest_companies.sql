SELECT data, cnpj_basico, capital_social, porte FROM companies WHERE data = (SELECT max(data) FROM companies)
