-- uses: location_layers
SELECT 'zoning' AS layer, count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM zone_inside z WHERE z.x = l.x AND z.y = l.y)) AS unmatched, count(*) AS locations FROM loc l
UNION ALL SELECT 'district', count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM loc_district z WHERE z.x = l.x AND z.y = l.y)), count(*) FROM loc l
UNION ALL SELECT 'subprefecture', count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM loc_sub z WHERE z.x = l.x AND z.y = l.y)), count(*) FROM loc l
UNION ALL SELECT 'macroarea', count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM loc_macro z WHERE z.x = l.x AND z.y = l.y)), count(*) FROM loc l
UNION ALL SELECT 'corridor', count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM loc_corridor z WHERE z.x = l.x AND z.y = l.y)), count(*) FROM loc l
