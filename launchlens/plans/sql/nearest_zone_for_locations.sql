-- uses: location_layers
SELECT x, y, feature_id, zoneamento_ajust AS Zone, distance FROM loc_zone
