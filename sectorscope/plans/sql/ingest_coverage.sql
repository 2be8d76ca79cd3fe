WITH r AS (
  SELECT *, regexp_replace(body, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS b FROM api_responses
),
ok AS (
  SELECT *, CASE WHEN status = 200 AND starts_with(b, '{') AND json_valid(b) THEN
              CASE WHEN json_type(b) = 'OBJECT' AND json_type(b, '$.articles') = 'ARRAY' THEN TRUE END END AS accepted
  FROM r
),
counts AS (
  SELECT response_id,
         (SELECT count(*) FROM range(CAST(json_array_length(b, '$.articles') AS BIGINT)) t(i)
          WHERE json_type(json_extract(b, '$.articles[' || i || ']')) = 'OBJECT') AS n
  FROM ok WHERE accepted
)
SELECT o.response_id, o.sector_id, o.slice_start, coalesce(c.n, 0) AS fetched,
       o.accepted IS NULL AS failed, coalesce(c.n, 0) >= 250 AS capped
FROM ok o LEFT JOIN counts c USING (response_id)
