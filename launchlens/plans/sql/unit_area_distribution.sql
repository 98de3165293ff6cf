-- uses: launch_table
SELECT ano, floor(area_util / 5) * 5 AS area_class, count(*) AS rows,
       CAST(coalesce(sum(num_total_), 0) AS BIGINT) AS n_unidades
FROM lt
WHERE origem = 'RESIDENCIAL' AND ano >= 2009 AND area_util IS NOT NULL AND NOT isnan(area_util) AND area_util >= 0
GROUP BY 1, 2
