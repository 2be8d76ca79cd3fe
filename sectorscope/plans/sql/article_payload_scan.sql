WITH r AS (
  SELECT *, regexp_replace(body, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS b FROM api_responses
),
ok AS (
  SELECT *, CASE WHEN status = 200 AND starts_with(b, '{') AND json_valid(b) THEN
              CASE WHEN json_type(b) = 'OBJECT' AND json_type(b, '$.articles') = 'ARRAY' THEN TRUE END END AS accepted
  FROM r
),
elems AS (
  SELECT response_id, sector_id, slice_start, fetched_at, unnest(range(CAST(json_array_length(b, '$.articles') AS BIGINT))) AS pos, b
  FROM ok WHERE accepted
),
e AS (SELECT *, json_extract(b, '$.articles[' || pos || ']') AS el FROM elems)
SELECT response_id, CAST(pos AS INTEGER) AS pos, sector_id, slice_start, fetched_at,
       CASE WHEN json_type(el, '$.title') = 'VARCHAR' THEN el ->> '$.title' END AS title,
       CASE WHEN json_type(el, '$.seendate') = 'VARCHAR' THEN el ->> '$.seendate' END AS seendate,
       CASE WHEN json_type(el, '$.domain') = 'VARCHAR' THEN el ->> '$.domain' END AS domain,
       CASE WHEN json_type(el, '$.url') = 'VARCHAR' THEN el ->> '$.url' END AS url
FROM e WHERE json_type(el) = 'OBJECT'
