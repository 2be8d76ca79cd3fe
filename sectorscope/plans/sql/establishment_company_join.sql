WITH est_latest AS (
  SELECT data, cnpj_basico, cnpj_ordem,
         CASE WHEN cnae_fiscal_principal IS NULL THEN NULL
              WHEN length(cnae_fiscal_principal) >= 7 THEN substr(cnae_fiscal_principal, 1, 7)
              ELSE lpad(cnae_fiscal_principal, 7, '0') END AS cnae7,
         situacao_cadastral, data_inicio_atividade, data_situacao_cadastral
  FROM establishments WHERE data = (SELECT max(data) FROM establishments)
),
matches AS (
  SELECT e.*, b.sector_id, b.priority, b.prefix, b.label, b.code,
         row_number() OVER (PARTITION BY e.rowid_, b.sector_id ORDER BY b.priority) AS rn
  FROM (SELECT *, row_number() OVER () AS rowid_ FROM est_latest) e
  JOIN (SELECT DISTINCT * FROM cnae_buckets) b ON starts_with(e.cnae7, b.prefix)
),
bucketed AS (SELECT * FROM matches WHERE rn = 1),
comp_latest AS (
  SELECT cnpj_basico, lower(porte) AS porte,
         CASE WHEN regexp_full_match(regexp_replace(capital_social, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?')
              THEN CAST(regexp_replace(capital_social, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,2)) END AS capital
  FROM companies WHERE data = (SELECT max(data) FROM companies)
),
groups AS (
  SELECT b.sector_id, c.porte, count(*) AS n, avg(c.capital) AS cap_mean,
         sum(c.capital) AS cap_sum, count(c.capital) AS cap_n
  FROM bucketed b JOIN comp_latest c ON b.cnpj_basico = c.cnpj_basico
  WHERE b.situacao_cadastral = '2'
  GROUP BY b.sector_id, c.porte
),
bucket_sectors AS (SELECT DISTINCT sector_id FROM cnae_buckets)
SELECT e.cnpj_basico, e.cnpj_ordem, e.cnae7, e.situacao_cadastral, c.capital, c.porte
FROM est_latest e JOIN comp_latest c ON e.cnpj_basico = c.cnpj_basico
