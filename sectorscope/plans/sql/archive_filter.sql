WITH terms AS (
  SELECT * FROM (VALUES ('saude', 'health_'), ('saude', 'saúde'), ('saude', 'clínica'), ('saude', 'hospital'),
                        ('educacao', 'edu_'), ('educacao', 'ensino'), ('educacao', 'faculdade'), ('educacao', 'escola'),
                        ('agro', 'agri_'), ('agro', 'agro'), ('agro', 'fertiliz'),
                        ('energia', 'energy_'), ('energia', 'solar')) t(sector_id, term)
)
SELECT DISTINCT a.record_id, t.sector_id
FROM news_archive a JOIN terms t
  ON coalesce(contains(lower(a.v2_themes), t.term), false) OR coalesce(contains(lower(a.v2_organizations), t.term), false)
WHERE a.date BETWEEN DATE '2026-07-20' - 180 AND DATE '2026-07-20'
