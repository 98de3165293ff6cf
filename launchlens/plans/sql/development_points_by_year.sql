-- uses: development_rows
SELECT ano, list_sort(list(DISTINCT {'x': x, 'y': y})) AS points, count(DISTINCT (x, y)) AS n_points
FROM dev_zone WHERE ano >= 2009 AND zoneamento_grupo = 'EETU' GROUP BY ano
