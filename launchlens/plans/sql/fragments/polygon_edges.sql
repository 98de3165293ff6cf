-- Every ring of every polygon layer, its edges (end points in canonical order) and bounding boxes.
poly_src AS (
    SELECT 'zoning' AS layer, feature_id, geometry FROM zoning_areas
    UNION ALL SELECT 'district', feature_id, geometry FROM district_areas
    UNION ALL SELECT 'subprefecture', feature_id, geometry FROM subprefecture_areas
    UNION ALL SELECT 'macroarea', feature_id, geometry FROM macro_areas
    UNION ALL SELECT 'corridor', feature_id, geometry FROM transit_corridors
),
poly_rings AS (
    SELECT layer, feature_id, pi AS part, ri AS ring, geometry[pi][ri] AS pts
    FROM poly_src, range(1, len(geometry) + 1) t1(pi), range(1, len(geometry[pi]) + 1) t2(ri)
),
poly_raw_edges AS (
    SELECT layer, feature_id, part, pts[k].x AS sx, pts[k].y AS sy,
           pts[k % len(pts) + 1].x AS tx, pts[k % len(pts) + 1].y AS ty
    FROM poly_rings, range(1, len(pts) + 1) t3(k)
),
poly_edges AS (
    SELECT layer, feature_id, part,
           CASE WHEN sw THEN tx ELSE sx END AS x1, CASE WHEN sw THEN ty ELSE sy END AS y1,
           CASE WHEN sw THEN sx ELSE tx END AS x2, CASE WHEN sw THEN sy ELSE ty END AS y2
    FROM (SELECT *, (sx > tx OR (sx = tx AND sy > ty)) AS sw FROM poly_raw_edges)
),
poly_box AS (
    SELECT layer, feature_id, min(least(x1, x2)) AS minx, max(greatest(x1, x2)) AS maxx,
           min(least(y1, y2)) AS miny, max(greatest(y1, y2)) AS maxy
    FROM poly_edges GROUP BY layer, feature_id
)
