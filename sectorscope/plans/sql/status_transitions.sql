WITH d AS (SELECT DISTINCT data FROM establishments ORDER BY data DESC LIMIT 2),
new_d AS (SELECT max(data) AS v FROM d), old_d AS (SELECT min(data) AS v FROM d WHERE data < (SELECT v FROM new_d)),
n AS (SELECT cnpj_basico, cnpj_ordem, min(coalesce(situacao_cadastral, 'null')) AS s FROM establishments WHERE data = (SELECT v FROM new_d) GROUP BY ALL),
o AS (SELECT cnpj_basico, cnpj_ordem, min(coalesce(situacao_cadastral, 'null')) AS s FROM establishments WHERE data = (SELECT v FROM old_d) GROUP BY ALL)
SELECT coalesce(o.s, 'absent') AS old_status, coalesce(n.s, 'absent') AS new_status, count(*) AS n
FROM o FULL OUTER JOIN n ON o.cnpj_basico = n.cnpj_basico AND o.cnpj_ordem = n.cnpj_ordem
GROUP BY ALL
