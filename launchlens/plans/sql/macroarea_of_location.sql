-- uses: location_layers
SELECT l.x, l.y, m.mc_sigla AS macroarea, coalesce(m.n_matches, 0) AS n_matches
FROM loc l LEFT JOIN loc_macro m ON m.x = l.x AND m.y = l.y
