-- uses: developments
SELECT id_empreendimento,
       CASE WHEN v < 35 THEN 'Menos de 35m²' WHEN v >= 35 THEN 'Mais de 35m²' END AS fx_area_util_media
FROM (SELECT id_empreendimento, CASE WHEN n_unidades <> 0 THEN area_util * 95e-2 / n_unidades END AS v FROM dev)
