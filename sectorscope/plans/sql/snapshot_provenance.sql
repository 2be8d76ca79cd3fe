SELECT max(data) AS snapshot,
       'RFB/CNPJ · ' || coalesce(['jan','fev','mar','abr','mai','jun','jul','ago','set','out','nov','dez'][month(max(data))] || '/' || CAST(year(max(data)) AS VARCHAR), 'n.d.') AS fonte
FROM establishments
