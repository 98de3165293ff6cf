-- uses: launch_table
SELECT id, id_empreendimento, upper(endereco) AS endereco, endereco_duplicado, preco_deflacionado, ano, fx_area_util,
       zoneamento_ajust, zoneamento_grupo, solo_uso, ca_maximo
FROM lt
