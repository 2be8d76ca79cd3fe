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
)
SELECT article_id, sector_id, title, day, source, url FROM clean
