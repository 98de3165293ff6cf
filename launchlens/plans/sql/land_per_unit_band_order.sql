-- uses: developments
SELECT fx_cota_parte, median_cota,
       CAST(row_number() OVER (ORDER BY median_cota IS NULL, median_cota, fx_cota_parte) AS INTEGER) AS level
FROM (
    SELECT fx_cota_parte, quantile_cont(cota_parte, 0.5) AS median_cota
    FROM (SELECT cota_parte,
                 CASE WHEN cota_parte BETWEEN 0 AND 49.999 THEN '0 a 50 m² por UH'
                      WHEN cota_parte BETWEEN 50 AND 99.999 THEN '50 a 100 m² por UH'
                      WHEN cota_parte BETWEEN 100 AND 999.999 THEN '100 a 1000 m² por UH'
                      WHEN cota_parte >= 1000 THEN 'Mais que 1000 m² por UH' ELSE 'Sem informação' END AS fx_cota_parte
          FROM dev)
    GROUP BY fx_cota_parte
)
