-- uses: development_rows
SELECT ano, grupo, count(DISTINCT id_empreendimento) AS n_empreendimentos, count(*) AS n_unidades,
       CASE WHEN count(*) = count(preco_m2) THEN avg(preco_m2) END AS preco_m2,
       CASE WHEN count(*) = count(preco_m2_deflacionado) THEN avg(preco_m2_deflacionado) END AS preco_m2_deflacionado
FROM (SELECT *, CASE WHEN zoneamento_grupo IS NULL THEN NULL WHEN zoneamento_grupo = 'EETU' THEN 'EETU'
                     ELSE 'Outro' END AS grupo FROM devrows)
WHERE ano >= 2009 GROUP BY ano, grupo
