-- uses: launch_table
SELECT fx_area_util, ano, count(DISTINCT coalesce(id_empreendimento, -1)) AS n_empreendimentos,
       CASE WHEN count(*) = count(num_total_) THEN CAST(sum(num_total_) AS BIGINT) END AS n_unidades,
       CASE WHEN count(*) = count(v) THEN sum(v) END AS vagas,
       CASE WHEN count(*) = count(num_total_) AND count(*) = count(v) AND sum(num_total_) <> 0
            THEN sum(v) / sum(num_total_) END AS vagas_por_unidade
FROM (SELECT *, CASE WHEN isnan(vagas) THEN NULL ELSE vagas END * num_total_ AS v FROM lt)
WHERE ano >= 2009 GROUP BY fx_area_util, ano
