-- uses: corridor_distance
SELECT id_empreendimento, feature_id, id_Eixo, NomeTransp, distance FROM dev_corridor
