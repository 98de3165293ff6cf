-- uses: development_rows
SELECT ano, CASE WHEN count(*) = count(area_terreno) THEN avg(area_terreno) END AS area_terreno
FROM devrows WHERE ano >= 2009 AND zoneamento_grupo = 'EETU' GROUP BY ano
