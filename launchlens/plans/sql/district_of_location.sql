-- uses: location_layers
SELECT l.x, l.y, d.ds_codigo, d.ds_nome FROM loc l LEFT JOIN loc_district d ON d.x = l.x AND d.y = l.y
