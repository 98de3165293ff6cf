-- uses: zoning_kept
SELECT zoneamento_grupo,
       CAST(row_number() OVER (ORDER BY
            CASE WHEN zoneamento_grupo IS NULL THEN 2
                 WHEN list_position(['ZCs&ZMs', 'EETU', 'EETU Futuros', 'ZEIS Aglomerado', 'ZEIS Vazio', 'Outros'],
                                    zoneamento_grupo) IS NOT NULL THEN 0 ELSE 1 END,
            list_position(['ZCs&ZMs', 'EETU', 'EETU Futuros', 'ZEIS Aglomerado', 'ZEIS Vazio', 'Outros'], zoneamento_grupo),
            zoneamento_grupo) AS INTEGER) AS level,
       polygons
FROM (SELECT zoneamento_grupo, count(*) AS polygons FROM zoning_kept GROUP BY 1)
