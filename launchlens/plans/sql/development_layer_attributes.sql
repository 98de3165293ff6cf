-- uses: development_rows
SELECT id_empreendimento, id_Eixo, NomeTransp, TipoTransp, zoneamento_ajust, zoneamento_grupo, solo_uso, ca_maximo,
       id_distrito, distrito, id_regional, regional, macroarea
FROM devrows
