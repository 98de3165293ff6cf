-- uses: developments
SELECT agente_ajust, ano, count(*) AS n_empreendimentos,
       CASE WHEN count(*) = count(n_unidades) THEN CAST(sum(n_unidades) AS BIGINT) END AS n_unidades,
       CASE WHEN count(*) = count(vgv_deflacionado) THEN sum(vgv_deflacionado) END AS vgv_deflacionado
FROM dev WHERE ano >= 2009 GROUP BY agente_ajust, ano
