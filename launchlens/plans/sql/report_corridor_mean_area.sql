-- uses: development_rows
SELECT ano, CASE WHEN count(*) = count(area_util_media) THEN avg(area_util_media) END AS area_util_media
FROM devrows WHERE ano >= 2009 AND zoneamento_grupo = 'EETU' GROUP BY ano
