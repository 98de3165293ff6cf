-- uses: development_rows
SELECT ano, porte, count(DISTINCT id_empreendimento) AS n_empreendimentos, count(*) AS n_unidades,
       CASE WHEN count(*) = count(preco_m2) THEN avg(preco_m2) END AS preco_m2,
       CASE WHEN count(*) = count(preco_m2_deflacionado) THEN avg(preco_m2_deflacionado) END AS preco_m2_deflacionado
FROM (SELECT *, CASE WHEN n_unidades BETWEEN 0 AND 49 THEN 'Até 50 UH''s'
            WHEN n_unidades BETWEEN 50 AND 199 THEN 'Entre 50 e 200 UH''s'
            WHEN n_unidades >= 200 THEN 'Mais que 200 UH''s' ELSE 'Sem informação' END AS porte FROM devrows)
WHERE ano >= 2009 GROUP BY ano, porte
