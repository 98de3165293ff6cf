-- uses: location_layers
SELECT x, y, feature_id, id_Eixo FROM loc_corridor
