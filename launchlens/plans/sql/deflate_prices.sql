-- uses: current_launches, igpm
SELECT c.id, CAST(date_trunc('month', c.data_lanca) - INTERVAL 1 MONTH AS DATE) AS index_month,
       CASE WHEN g.value <> 0 THEN c.preco_unid * (SELECT base FROM igpm_base) / g.value END AS preco_deflacionado
FROM cur c
LEFT JOIN igpm g ON g.month = CAST(date_trunc('month', c.data_lanca) - INTERVAL 1 MONTH AS DATE)
