-- uses: development_rows
SELECT ano, CASE WHEN count(*) = count(area_util_dp) THEN avg(area_util_dp) END AS area_util_dp
FROM devrows WHERE ano >= 2009 AND zoneamento_grupo = 'EETU' GROUP BY ano
