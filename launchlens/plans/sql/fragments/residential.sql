-- uses: current_launches, igpm
-- Current residential rows with a point, NaN read as NULL, with the real price per unit.
res AS (
    SELECT c.id, c.geometry.x AS x, c.geometry.y AS y, c.received_at, c.nome_empre, c.endereco, c.agente,
           c.data_lanca, c.num_total_ AS w,
           CASE WHEN isnan(c.vagas) THEN NULL ELSE c.vagas END AS vagas,
           CASE WHEN isnan(c.area_util) THEN NULL ELSE c.area_util END AS area,
           CASE WHEN isnan(c.area_total) THEN NULL ELSE c.area_total END AS area_total,
           CASE WHEN isnan(c.area_terre) THEN NULL ELSE c.area_terre END AS land,
           CASE WHEN isnan(c.preco_unid) THEN NULL ELSE c.preco_unid END AS price,
           CASE WHEN g.value <> 0 THEN c.preco_unid * (SELECT base FROM igpm_base) / g.value END AS real_price
    FROM cur c
    LEFT JOIN igpm g ON g.month = CAST(date_trunc('month', c.data_lanca) - INTERVAL 1 MONTH AS DATE)
    WHERE c.origem = 'RESIDENCIAL' AND c.geometry.x IS NOT NULL AND c.geometry.y IS NOT NULL
)
