SELECT '20/07/2026' AS gerado_em, 'últimos 30 dias' AS janela,
       'RFB/CNPJ · ' || coalesce(['jan','fev','mar','abr','mai','jun','jul','ago','set','out','nov','dez'][month(max(data))] || '/' || CAST(year(max(data)) AS VARCHAR), 'n.d.') AS base_cnpj,
       'feed de artigos · backfill 180d' AS fonte_noticias
FROM establishments
