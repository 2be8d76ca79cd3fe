WITH r AS (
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
per_batch AS (SELECT sector_id, count(*) AS batches, count(*) FILTER (WHERE NOT ok) AS failed FROM p GROUP BY sector_id),
per_title AS (SELECT sector_id, count(*) AS titles, count(*) FILTER (WHERE label_fallback) AS fallback FROM labels GROUP BY sector_id)
SELECT b.sector_id, b.batches, b.failed, coalesce(t.titles, 0) AS titles, coalesce(t.fallback, 0) AS fallback,
       CASE WHEN coalesce(t.titles, 0) > 0 THEN t.fallback / t.titles ELSE 0.0 END AS share
FROM per_batch b LEFT JOIN per_title t USING (sector_id)
