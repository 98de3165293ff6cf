-- uses: development_rows
SELECT ano, count(DISTINCT id_empreendimento) AS n_empreendimentos,
       CASE WHEN count(*) = count(n_unidades_media) THEN avg(n_unidades_media) END AS n_unidades_media
FROM devrows WHERE ano >= 2009 AND zoneamento_grupo = 'EETU' GROUP BY ano
