-- uses: developments
SELECT id_empreendimento,
       CASE WHEN n_unidades BETWEEN 0 AND 49 THEN 'Até 50 UH''s'
            WHEN n_unidades BETWEEN 50 AND 199 THEN 'Entre 50 e 200 UH''s'
            WHEN n_unidades >= 200 THEN 'Mais que 200 UH''s' ELSE 'Sem informação' END AS porte,
       CASE WHEN area_terreno BETWEEN 0 AND 4999.999 THEN '0 a 5000 m²'
            WHEN area_terreno BETWEEN 5000 AND 9999.999 THEN '5000 a 10000 m²'
            WHEN area_terreno BETWEEN 10000 AND 19999.999 THEN '10000 a 20000m²'
            WHEN area_terreno >= 20000 THEN 'Mais que 20000 m2' ELSE 'Sem informação' END AS fx_area_terreno,
       CASE WHEN cota_parte BETWEEN 0 AND 49.999 THEN '0 a 50 m² por UH'
            WHEN cota_parte BETWEEN 50 AND 99.999 THEN '50 a 100 m² por UH'
            WHEN cota_parte BETWEEN 100 AND 999.999 THEN '100 a 1000 m² por UH'
            WHEN cota_parte >= 1000 THEN 'Mais que 1000 m² por UH' ELSE 'Sem informação' END AS fx_cota_parte
FROM dev
