-- uses: location_layers
SELECT l.x, l.y, s.sp_id, s.sp_nome FROM loc l LEFT JOIN loc_sub s ON s.x = l.x AND s.y = l.y
