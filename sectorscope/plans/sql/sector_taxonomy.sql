SELECT s.sector_id, s.nome, s.position, b.priority, b.prefix, b.label, b.code
FROM sector_config s LEFT JOIN cnae_buckets b ON b.sector_id = s.sector_id
