WITH r AS (
  SELECT *, regexp_replace(body, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS b FROM api_responses
),
accepted AS (
  SELECT DISTINCT sector_id, slice_start, slice_end FROM r
  WHERE status = 200 AND starts_with(b, '{') AND json_valid(b)
    AND CASE WHEN json_valid(b) THEN json_type(b) = 'OBJECT' AND json_type(b, '$.articles') = 'ARRAY' END
),
attempts AS (SELECT sector_id, slice_start, slice_end, count(*) AS n FROM api_responses GROUP BY ALL),
w AS (
  SELECT s.sector_id, TIMESTAMPTZ '2026-07-20 06:00:00+00' - INTERVAL 180 DAY + k * INTERVAL 7 DAY AS slice_start
  FROM sector_config s CROSS JOIN range(26) t(k)
),
slices AS (SELECT sector_id, slice_start, least(slice_start + INTERVAL 7 DAY, TIMESTAMPTZ '2026-07-20 06:00:00+00') AS slice_end FROM w)
SELECT s.sector_id, s.slice_start, s.slice_end, coalesce(a.n, 0) AS attempts
FROM slices s LEFT JOIN attempts a USING (sector_id, slice_start, slice_end)
WHERE NOT EXISTS (
  SELECT 1 FROM accepted c WHERE c.sector_id = s.sector_id AND c.slice_start = s.slice_start AND c.slice_end = s.slice_end
)
