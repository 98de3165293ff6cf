-- uses: scenarios
SELECT distrito, ano, count(DISTINCT id_empreendimento) AS n_empreendimentos,
       CASE WHEN count(*) = count(cenario_1) THEN sum(cenario_1) END AS cenario_1,
           CASE WHEN count(*) = count(cenario_2) THEN sum(cenario_2) END AS cenario_2,
           CASE WHEN count(*) = count(cenario_3) THEN sum(cenario_3) END AS cenario_3
FROM devsc WHERE ano >= 2019 AND zoneamento_grupo = 'EETU' GROUP BY distrito, ano
