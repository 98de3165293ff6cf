-- uses: polygon_edges
-- Ring checks of every zoning polygon and the kept, classified polygons.
zoning_ring_flags AS (
    SELECT feature_id,
           bool_or(len(pts) = 0 OR pts[1] IS DISTINCT FROM pts[len(pts)]) AS not_closed,
           bool_or(len(pts) < 4) AS too_few_points
    FROM poly_rings WHERE layer = 'zoning' GROUP BY feature_id
),
zoning_seg AS (
    SELECT feature_id, part, ring, k, len(pts) - 1 AS m,
           pts[k].x AS ax1, pts[k].y AS ay1, pts[k + 1].x AS ax2, pts[k + 1].y AS ay2,
           pts[CASE WHEN k = 1 THEN len(pts) - 1 ELSE k - 1 END].x AS ax0,
           pts[CASE WHEN k = 1 THEN len(pts) - 1 ELSE k - 1 END].y AS ay0
    FROM poly_rings, range(1, len(pts)) t(k) WHERE layer = 'zoning'
),
zoning_crossing AS (
    SELECT DISTINCT feature_id FROM (
        SELECT a.feature_id, a.part = b.part AND a.ring = b.ring AS same_ring,
               -- The ring of one edge has a corner inside the other edge and leaves on the other side.
               sign((a.ax2 - a.ax1) * (b.ay0 - a.ay1) - (a.ay2 - a.ay1) * (b.ax0 - a.ax1)) AS before_b,
               sign((b.ax2 - b.ax1) * (a.ay0 - b.ay1) - (b.ay2 - b.ay1) * (a.ax0 - b.ax1)) AS before_a,
               (b.ax1, b.ay1) NOT IN ((a.ax1, a.ay1), (a.ax2, a.ay2)) AS b1_off_ends,
               (a.ax1, a.ay1) NOT IN ((b.ax1, b.ay1), (b.ax2, b.ay2)) AS a1_off_ends,
               sign((a.ax2 - a.ax1) * (b.ay1 - a.ay1) - (a.ay2 - a.ay1) * (b.ax1 - a.ax1)) AS o1,
               sign((a.ax2 - a.ax1) * (b.ay2 - a.ay1) - (a.ay2 - a.ay1) * (b.ax2 - a.ax1)) AS o2,
               sign((b.ax2 - b.ax1) * (a.ay1 - b.ay1) - (b.ay2 - b.ay1) * (a.ax1 - b.ax1)) AS o3,
               sign((b.ax2 - b.ax1) * (a.ay2 - b.ay1) - (b.ay2 - b.ay1) * (a.ax2 - b.ax1)) AS o4,
               b.ax1 BETWEEN least(a.ax1, a.ax2) AND greatest(a.ax1, a.ax2)
                 AND b.ay1 BETWEEN least(a.ay1, a.ay2) AND greatest(a.ay1, a.ay2) AS b1_on_a,
               b.ax2 BETWEEN least(a.ax1, a.ax2) AND greatest(a.ax1, a.ax2)
                 AND b.ay2 BETWEEN least(a.ay1, a.ay2) AND greatest(a.ay1, a.ay2) AS b2_on_a,
               a.ax1 BETWEEN least(b.ax1, b.ax2) AND greatest(b.ax1, b.ax2)
                 AND a.ay1 BETWEEN least(b.ay1, b.ay2) AND greatest(b.ay1, b.ay2) AS a1_on_b,
               a.ax2 BETWEEN least(b.ax1, b.ax2) AND greatest(b.ax1, b.ax2)
                 AND a.ay2 BETWEEN least(b.ay1, b.ay2) AND greatest(b.ay1, b.ay2) AS a2_on_b
        FROM zoning_seg a JOIN zoning_seg b
          ON a.feature_id = b.feature_id AND (a.part, a.ring, a.k) < (b.part, b.ring, b.k)
         AND NOT (a.part = b.part AND a.ring = b.ring AND (b.k - a.k = 1 OR (a.k = 1 AND b.k = a.m)))
    )
    WHERE (o1 * o2 < 0 AND o3 * o4 < 0)
       OR (same_ring AND ((o1 = 0 AND b1_on_a) OR (o2 = 0 AND b2_on_a) OR (o3 = 0 AND a1_on_b) OR (o4 = 0 AND a2_on_b)))
       OR (NOT same_ring AND ((o1 = 0 AND b1_on_a AND b1_off_ends AND before_b * o2 < 0)
                              OR (o3 = 0 AND a1_on_b AND a1_off_ends AND before_a * o4 < 0)))
),
zoning_validity AS (
    SELECT z.feature_id,
           CASE WHEN coalesce(f.not_closed, false) THEN 'not_closed'
                WHEN coalesce(f.too_few_points, true) THEN 'too_few_points'
                WHEN c.feature_id IS NOT NULL THEN 'self_crossing' END AS reason,
           z.Zone IS NULL AS null_zone
    FROM zoning_areas z
    LEFT JOIN zoning_ring_flags f ON f.feature_id = z.feature_id
    LEFT JOIN zoning_crossing c ON c.feature_id = z.feature_id
),
zone_lookup AS (
    SELECT Zone, min({'g': ZoneGroup, 'u': "Use", 'f': FARmax}) AS c FROM zone_classes GROUP BY Zone
),
zoning_kept AS (
    SELECT z.feature_id, z.Zone AS zoneamento_ajust,
           CASE WHEN l.c.g IN ('ZPI&DE', 'ZE&P', 'ZE&PR', 'ZCOR') THEN 'Outros' ELSE l.c.g END AS zoneamento_grupo,
           CASE l.c.u WHEN 'mixed use' THEN 'misto' WHEN 'unique use' THEN 'único' END AS solo_uso,
           CASE WHEN l.c.f = floor(l.c.f) THEN CAST(CAST(l.c.f AS BIGINT) AS VARCHAR)
                ELSE CAST(l.c.f AS VARCHAR) END AS ca_maximo
    FROM zoning_areas z
    JOIN zoning_validity v ON v.feature_id = z.feature_id AND v.reason IS NULL AND NOT v.null_zone
    LEFT JOIN zone_lookup l ON l.Zone = z.Zone
)
