-- uses: development_rows
SELECT ano, CASE WHEN count(*) = count(vagas) THEN sum(vagas) END AS vagas
FROM devrows WHERE ano >= 2009 AND zoneamento_grupo = 'EETU' GROUP BY ano
