WITH raw AS (SELECT DISTINCT * FROM news_articles),
trimmed AS (
  SELECT *, regexp_replace(title, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t FROM raw
),
clean AS (
  SELECT article_id, sector_id, t AS title,
         coalesce(CAST(try_strptime(substr(seendate, 1, 15), '%Y%m%dT%H%M%S') AS DATE), DATE '2026-07-20') AS day,
         coalesce(domain, '') AS source, coalesce(url, '') AS url, seendate, source_country
  FROM trimmed
  WHERE t <> '' AND seendate IS NOT NULL AND seendate <> ''
),
keyed AS (
  SELECT *,
         substr(regexp_replace(lower(title), '[^\p{L}\p{N}_]+', '', 'g'), 1, 60) AS title_key,
         CASE WHEN regexp_full_match(substr(seendate, 7, 2), '[0-9]{2}')
              THEN substr(seendate, 1, 6) || lpad(CAST(CAST(substr(seendate, 7, 2) AS INTEGER) // 2 AS VARCHAR), 2, '0')
              ELSE '20260710' END AS bucket
  FROM clean
),
dedup AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY sector_id, title_key, bucket ORDER BY article_id) AS rn FROM keyed
  ) WHERE rn = 1
),
agg AS (
  SELECT s.sector_id,
         count(d.article_id) FILTER (WHERE d.day >= DATE '2026-07-20' - 30 AND d.day < DATE '2026-07-20') AS count30,
         count(d.article_id) FILTER (WHERE d.day >= DATE '2026-07-20' - 120 AND d.day < DATE '2026-07-20' - 30) AS prior
  FROM sector_config s LEFT JOIN dedup d ON d.sector_id = s.sector_id
  GROUP BY s.sector_id
),
base AS (SELECT sector_id, count30, greatest((((1 * (prior)) - ((((1 * (prior)) % (3)) + (3)) % (3))) // (3) + CASE WHEN 2 * ((((1 * (prior)) % (3)) + (3)) % (3)) > (3) OR (2 * ((((1 * (prior)) % (3)) + (3)) % (3)) = (3) AND (((1 * (prior)) - ((((1 * (prior)) % (3)) + (3)) % (3))) // (3)) % 2 <> 0) THEN 1 ELSE 0 END), 1) AS avg90 FROM agg),
scored AS (SELECT *, (((100 * (count30 - avg90)) - ((((100 * (count30 - avg90)) % (avg90)) + (avg90)) % (avg90))) // (avg90) + CASE WHEN 2 * ((((100 * (count30 - avg90)) % (avg90)) + (avg90)) % (avg90)) > (avg90) OR (2 * ((((100 * (count30 - avg90)) % (avg90)) + (avg90)) % (avg90)) = (avg90) AND (((100 * (count30 - avg90)) - ((((100 * (count30 - avg90)) % (avg90)) + (avg90)) % (avg90))) // (avg90)) % 2 <> 0) THEN 1 ELSE 0 END) AS h FROM base),
est_latest AS (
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
bucket_sectors AS (SELECT DISTINCT sector_id FROM cnae_buckets),
flows AS (
  SELECT sector_id, code, label,
         count(*) FILTER (WHERE situacao_cadastral = '2') AS ativas,
         count(*) FILTER (WHERE data_inicio_atividade >= DATE '2025-07-20') AS aberturas,
         count(*) FILTER (WHERE situacao_cadastral = '8' AND data_situacao_cadastral >= DATE '2025-07-20') AS baixas
  FROM bucketed GROUP BY sector_id, code, label
),
tot AS (
  SELECT s.sector_id, coalesce(sum(f.ativas), 0) AS ativas, coalesce(sum(f.aberturas), 0) AS aberturas12m,
         coalesce(sum(f.baixas), 0) AS baixas12m
  FROM bucket_sectors s LEFT JOIN flows f ON f.sector_id = s.sector_id GROUP BY s.sector_id
),
cap AS (
  SELECT s.sector_id, coalesce(CAST(round_even(m.v, 0) AS BIGINT), 0) AS capital_medio
  FROM bucket_sectors s LEFT JOIN (
    SELECT sector_id, sum(CAST(cap_sum AS DOUBLE) / cap_n * n) / sum(n) AS v FROM groups WHERE cap_n > 0 GROUP BY sector_id
  ) m ON m.sector_id = s.sector_id
),
per AS (
  SELECT s.sector_id,
         coalesce(sum(g.n) FILTER (WHERE lower(trim(g.porte)) IN ('1', '01', 'micro empresa')), 0) AS me,
         coalesce(sum(g.n) FILTER (WHERE lower(trim(g.porte)) IN ('3', '03', 'empresa de pequeno porte')), 0) AS epp,
         coalesce(sum(g.n) FILTER (WHERE g.porte IS NULL OR lower(trim(g.porte)) NOT IN ('1', '01', 'micro empresa', '3', '03', 'empresa de pequeno porte')), 0) AS demais
  FROM bucket_sectors s LEFT JOIN groups g ON g.sector_id = s.sector_id GROUP BY s.sector_id
),
shares AS (
  SELECT sector_id,
         (((100 * (me)) - ((((100 * (me)) % (den)) + (den)) % (den))) // (den) + CASE WHEN 2 * ((((100 * (me)) % (den)) + (den)) % (den)) > (den) OR (2 * ((((100 * (me)) % (den)) + (den)) % (den)) = (den) AND (((100 * (me)) - ((((100 * (me)) % (den)) + (den)) % (den))) // (den)) % 2 <> 0) THEN 1 ELSE 0 END) / 100.0 AS share_me,
         (((100 * (epp)) - ((((100 * (epp)) % (den)) + (den)) % (den))) // (den) + CASE WHEN 2 * ((((100 * (epp)) % (den)) + (den)) % (den)) > (den) OR (2 * ((((100 * (epp)) % (den)) + (den)) % (den)) = (den) AND (((100 * (epp)) - ((((100 * (epp)) % (den)) + (den)) % (den))) // (den)) % 2 <> 0) THEN 1 ELSE 0 END) / 100.0 AS share_epp,
         (((100 * (demais)) - ((((100 * (demais)) % (den)) + (den)) % (den))) // (den) + CASE WHEN 2 * ((((100 * (demais)) % (den)) + (den)) % (den)) > (den) OR (2 * ((((100 * (demais)) % (den)) + (den)) % (den)) = (den) AND (((100 * (demais)) - ((((100 * (demais)) % (den)) + (den)) % (den))) // (den)) % 2 <> 0) THEN 1 ELSE 0 END) / 100.0 AS share_demais
  FROM (SELECT *, CASE WHEN me + epp + demais > 0 THEN me + epp + demais ELSE 1 END AS den FROM per)
),
fonte AS (
  SELECT 'RFB/CNPJ · ' || coalesce(['jan','fev','mar','abr','mai','jun','jul','ago','set','out','nov','dez'][month(max(data))] || '/' || CAST(year(max(data)) AS VARCHAR), 'n.d.') AS fonte
  FROM establishments
),
structure AS (
  SELECT t.sector_id, (SELECT fonte FROM fonte) AS fonte, t.ativas, t.aberturas12m, t.baixas12m, c.capital_medio,
         sh.share_me, sh.share_epp, sh.share_demais
  FROM tot t JOIN cap c USING (sector_id) JOIN shares sh USING (sector_id)
)
SELECT c.sector_id, c.nome, c.cor, m.count30, m.avg90, m.h / 100.0 AS momentum,
       CASE WHEN m.h > 10 THEN 'up' WHEN m.h < -10 THEN 'down' ELSE 'flat' END AS trend,
       s.ativas, s.aberturas12m, s.baixas12m, s.capital_medio
FROM sector_config c JOIN scored m ON m.sector_id = c.sector_id LEFT JOIN structure s ON s.sector_id = c.sector_id
