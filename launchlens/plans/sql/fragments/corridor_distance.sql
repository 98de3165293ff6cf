-- uses: developments, polygon_edges
-- Per development: nearest transit-corridor polygon by brute force over every corridor edge
-- (0 inside or on an edge), ties to the lowest feature_id.
dev_corridor AS (
    SELECT d.id_empreendimento, n.feature_id, t.ID_EIXO AS id_Eixo, t.NOMETRANSP AS NomeTransp, n.distance
    FROM dev d
    LEFT JOIN (
        SELECT x, y, b.f AS feature_id, b.d AS distance FROM (
            SELECT x, y, min({'d': CASE WHEN inside OR on_edge THEN 0.0 ELSE d END, 'f': feature_id}) AS b
            FROM (
                SELECT x, y, feature_id, bool_or(inside) AS inside, bool_or(on_edge) AS on_edge, min(d) AS d
                FROM (
                    SELECT x, y, feature_id, part,
                           sum(CASE WHEN (y1 <= y AND y < y2 AND cr > 0) OR (y2 <= y AND y < y1 AND cr < 0)
                                    THEN 1 ELSE 0 END) % 2 = 1 AS inside,
                           bool_or(cr = 0 AND x BETWEEN least(x1, x2) AND greatest(x1, x2)
                                   AND y BETWEEN least(y1, y2) AND greatest(y1, y2)) AS on_edge,
                           min(CASE
                               WHEN l2 = 0 THEN sqrt((x - x1) * (x - x1) + (y - y1) * (y - y1))
                               WHEN ((x - x1) * dx + (y - y1) * dy) / l2 <= 0
                                   THEN sqrt((x - x1) * (x - x1) + (y - y1) * (y - y1))
                               WHEN ((x - x1) * dx + (y - y1) * dy) / l2 >= 1
                                   THEN sqrt((x - x2) * (x - x2) + (y - y2) * (y - y2))
                               ELSE abs(((y1 - y) * dx - (x1 - x) * dy) / l2) * sqrt(l2) END) AS d
                    FROM (
                        SELECT p.x, p.y, e.feature_id, e.part, e.x1, e.y1, e.x2, e.y2,
                               e.x2 - e.x1 AS dx, e.y2 - e.y1 AS dy,
                               (e.x2 - e.x1) * (e.x2 - e.x1) + (e.y2 - e.y1) * (e.y2 - e.y1) AS l2,
                               (e.x2 - e.x1) * (p.y - e.y1) - (e.y2 - e.y1) * (p.x - e.x1) AS cr
                        FROM (SELECT DISTINCT x, y FROM dev) p, poly_edges e
                        WHERE e.layer = 'corridor'
                    )
                    GROUP BY x, y, feature_id, part
                )
                GROUP BY x, y, feature_id
            )
            GROUP BY x, y
        )
    ) n ON n.x = d.x AND n.y = d.y
    LEFT JOIN transit_corridors t ON t.feature_id = n.feature_id
)
