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
r AS (
  SELECT batch_id, sector_id, titles, replied_at,
         regexp_replace(regexp_replace(regexp_replace(reply, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^```json', ''), '```$', '') AS body0
  FROM classifier_replies
),
b AS (
  SELECT batch_id, sector_id, titles, replied_at, regexp_replace(body0, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS body FROM r
),
p AS (
  SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' END, false) AS ok FROM b
),
t AS (
  SELECT batch_id, sector_id, replied_at, ok, body, unnest(titles) AS title, unnest(range(len(titles))) AS pos FROM p
),
e AS (
  SELECT batch_id, sector_id, replied_at, ok, CAST(pos AS INTEGER) AS pos, title,
         CASE WHEN ok THEN json_extract(body, '$[' || pos || ']') END AS el
  FROM t
),
typed AS (
  SELECT *, coalesce(json_type(el) = 'OBJECT', false) AS obj, json_type(el, '$.relevante') AS rt FROM e
),
labels AS (
  SELECT batch_id, sector_id, replied_at, pos, title,
         CASE WHEN NOT obj OR rt IS NULL THEN true
              WHEN rt = 'BOOLEAN' THEN (el ->> '$.relevante') = 'true'
              WHEN rt = 'NULL' THEN false
              WHEN rt = 'VARCHAR' THEN (el ->> '$.relevante') <> ''
              WHEN rt = 'ARRAY' THEN json_array_length(el, '$.relevante') > 0
              WHEN rt = 'OBJECT' THEN len(json_keys(el, '$.relevante')) > 0
              ELSE CAST(el ->> '$.relevante' AS DOUBLE) <> 0 END AS relevante,
         CASE WHEN obj AND json_type(el, '$.tipo') = 'VARCHAR'
                   AND (el ->> '$.tipo') IN ('M&A', 'Captação', 'IPO', 'Distress', 'Regulatório', 'Resultado', 'Tese')
              THEN el ->> '$.tipo' ELSE 'Tese' END AS tipo,
         CASE WHEN obj AND json_type(el, '$.empresas') = 'ARRAY'
              THEN list_transform(list_filter(json_extract(el, '$.empresas[*]'), lambda x: json_type(x) = 'VARCHAR'), lambda x: json_extract_string(x, '$'))
              ELSE CAST([] AS VARCHAR[]) END AS empresas,
         CASE WHEN obj AND json_type(el, '$.valor') = 'VARCHAR' THEN el ->> '$.valor' ELSE '' END AS valor,
         NOT obj AS label_fallback,
         ok
  FROM typed
),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY sector_id, title ORDER BY replied_at DESC, batch_id DESC, pos) AS bn FROM labels
  ) WHERE bn = 1
),
relevant AS (
  SELECT d.article_id, d.sector_id, d.day, d.source, d.title,
         coalesce(b.tipo, 'Tese') AS tipo, coalesce(b.empresas, CAST([] AS VARCHAR[])) AS empresas, coalesce(b.valor, '') AS valor
  FROM dedup d LEFT JOIN best b ON b.sector_id = d.sector_id AND b.title = d.title
  WHERE coalesce(b.relevante, true)
)
SELECT sector_id, CAST(rank AS INTEGER) AS rank, article_id, strftime(day, '%d/%m') AS date_txt, source, title, tipo, empresas, valor
FROM (SELECT *, row_number() OVER (PARTITION BY sector_id ORDER BY day DESC, article_id) AS rank FROM relevant)
WHERE rank <= 8
