WITH w AS (
  SELECT s.sector_id, k,
         TIMESTAMPTZ '2026-07-20 06:00:00+00' - INTERVAL 180 DAY + k * INTERVAL 7 DAY AS slice_start
  FROM sector_config s CROSS JOIN range(26) t(k)
)
SELECT sector_id, CAST(k AS INTEGER) AS k, slice_start,
       least(slice_start + INTERVAL 7 DAY, TIMESTAMPTZ '2026-07-20 06:00:00+00') AS slice_end
FROM w
