-- uses: current_launches, locations, polygon_edges, zoning_kept
-- Point-in-polygon tests of every location against every layer, by brute force inside bounding boxes.
pip_part AS (
    SELECT x, y, layer, feature_id, part,
           sum(CASE WHEN (y1 <= y AND y < y2 AND cr > 0) OR (y2 <= y AND y < y1 AND cr < 0)
                    THEN 1 ELSE 0 END) % 2 = 1 AS inside,
           bool_or(cr = 0 AND x BETWEEN least(x1, x2) AND greatest(x1, x2)
                   AND y BETWEEN least(y1, y2) AND greatest(y1, y2)) AS on_edge
    FROM (
        SELECT p.x, p.y, e.layer, e.feature_id, e.part, e.x1, e.y1, e.x2, e.y2,
               (e.x2 - e.x1) * (p.y - e.y1) - (e.y2 - e.y1) * (p.x - e.x1) AS cr
        FROM loc p
        JOIN poly_box b ON p.x BETWEEN b.minx AND b.maxx AND p.y BETWEEN b.miny AND b.maxy
        JOIN poly_edges e ON e.layer = b.layer AND e.feature_id = b.feature_id
    )
    GROUP BY x, y, layer, feature_id, part
),
pip AS (
    SELECT x, y, layer, feature_id, bool_or(inside) AS inside, bool_or(on_edge) AS on_edge
    FROM pip_part GROUP BY x, y, layer, feature_id
),
zone_inside AS (
    SELECT x, y, min(feature_id) AS feature_id
    FROM pip WHERE layer = 'zoning' AND (inside OR on_edge)
      AND feature_id IN (SELECT feature_id FROM zoning_kept)
    GROUP BY x, y
),
zone_outside AS (
    SELECT x, y, b.f AS feature_id, b.d AS distance FROM (
        SELECT p.x, p.y, min({'d': CASE
                WHEN l2 = 0 THEN sqrt((p.x - e.x1) * (p.x - e.x1) + (p.y - e.y1) * (p.y - e.y1))
                WHEN ((p.x - e.x1) * dx + (p.y - e.y1) * dy) / l2 <= 0
                    THEN sqrt((p.x - e.x1) * (p.x - e.x1) + (p.y - e.y1) * (p.y - e.y1))
                WHEN ((p.x - e.x1) * dx + (p.y - e.y1) * dy) / l2 >= 1
                    THEN sqrt((p.x - e.x2) * (p.x - e.x2) + (p.y - e.y2) * (p.y - e.y2))
                ELSE abs(((e.y1 - p.y) * dx - (e.x1 - p.x) * dy) / l2) * sqrt(l2) END,
              'f': e.feature_id}) AS b
        FROM (SELECT x, y FROM loc ANTI JOIN zone_inside USING (x, y)) p,
             (SELECT *, x2 - x1 AS dx, y2 - y1 AS dy, (x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1) AS l2
              FROM poly_edges WHERE layer = 'zoning' AND feature_id IN (SELECT feature_id FROM zoning_kept)) e
        GROUP BY p.x, p.y
    )
),
loc_zone AS (
    SELECT n.x, n.y, n.feature_id, n.distance, k.zoneamento_ajust, k.zoneamento_grupo, k.solo_uso, k.ca_maximo
    FROM (SELECT x, y, feature_id, 0.0 AS distance FROM zone_inside
          UNION ALL SELECT x, y, feature_id, distance FROM zone_outside) n
    JOIN zoning_kept k ON k.feature_id = n.feature_id
),
loc_corridor AS (
    SELECT p.x, p.y, p.feature_id, t.ID_EIXO AS id_Eixo, t.NOMETRANSP AS NomeTransp, t.TIPOTRANSP AS TipoTransp
    FROM pip p JOIN transit_corridors t ON t.feature_id = p.feature_id
    WHERE p.layer = 'corridor' AND (p.inside OR p.on_edge)
),
loc_interior AS (
    SELECT x, y, layer, min(feature_id) AS feature_id, count(*) AS n_matches
    FROM pip WHERE inside AND NOT on_edge AND layer IN ('district', 'subprefecture', 'macroarea')
    GROUP BY x, y, layer
),
loc_district AS (
    SELECT i.x, i.y, d.ds_codigo, d.ds_nome FROM loc_interior i JOIN district_areas d ON d.feature_id = i.feature_id
    WHERE i.layer = 'district'
),
loc_sub AS (
    SELECT i.x, i.y, s.sp_id, s.sp_nome FROM loc_interior i JOIN subprefecture_areas s ON s.feature_id = i.feature_id
    WHERE i.layer = 'subprefecture'
),
loc_macro AS (
    SELECT i.x, i.y, m.mc_sigla, i.n_matches FROM loc_interior i JOIN macro_areas m ON m.feature_id = i.feature_id
    WHERE i.layer = 'macroarea'
)
