SELECT record_id, date, source_common_name AS source, document_identifier AS url,
       v2_themes AS themes, v2_persons AS persons, v2_organizations AS organizations
FROM news_archive WHERE date BETWEEN DATE '2026-07-20' - 180 AND DATE '2026-07-20'
