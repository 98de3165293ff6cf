-- uses: developments
SELECT fx_area_terreno, median_area,
       CAST(row_number() OVER (ORDER BY median_area IS NULL, median_area, fx_area_terreno) AS INTEGER) AS level
FROM (
    SELECT fx_area_terreno, quantile_cont(area_terreno, 0.5) AS median_area
    FROM (SELECT area_terreno,
                 CASE WHEN area_terreno BETWEEN 0 AND 4999.999 THEN '0 a 5000 m²'
                      WHEN area_terreno BETWEEN 5000 AND 9999.999 THEN '5000 a 10000 m²'
                      WHEN area_terreno BETWEEN 10000 AND 19999.999 THEN '10000 a 20000m²'
                      WHEN area_terreno >= 20000 THEN 'Mais que 20000 m2' ELSE 'Sem informação' END AS fx_area_terreno
          FROM dev)
    GROUP BY fx_area_terreno
)
