-- uses: developments
SELECT id_empreendimento, area_terreno, area_util, area_total, area_util_acima_35m2, area_util_media,
       area_util_dp, cota_parte
FROM dev
