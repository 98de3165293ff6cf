-- uses: current_launches, locations, polygon_edges, zoning_kept, location_layers
-- Each year-end snapshot on its own: the rows received by then, their current versions and their roll-up.
, snapshots AS (
    SELECT CAST(range AS INTEGER) AS snapshot
    FROM range(2019, (SELECT greatest(max(year(received_at)), 2019) FROM launch_records) + 1)
),
newest AS (
    SELECT s.snapshot, r.*, max(received_at) OVER (PARTITION BY s.snapshot, id) AS newest_at
    FROM snapshots s JOIN (SELECT DISTINCT * FROM launch_records) r ON year(r.received_at) <= s.snapshot
),
known AS (
    SELECT *, count(*) OVER (PARTITION BY snapshot, id) AS versions FROM newest WHERE received_at = newest_at
),
units AS (
    SELECT snapshot, geometry.x AS x, geometry.y AS y, data_lanca, num_total_ AS w,
           CASE WHEN isnan(area_util) THEN NULL ELSE area_util END AS area
    FROM known
    WHERE versions = 1 AND origem = 'RESIDENCIAL' AND geometry.x IS NOT NULL AND geometry.y IS NOT NULL
),
flagged AS (SELECT *, coalesce(95e-2 * area < 35, false) AS small FROM units),
totals AS (
    SELECT snapshot, x, y,
           CASE WHEN count(*) = count(data_lanca) THEN year(max(data_lanca)) END AS ano,
           CASE WHEN count(*) = count(w) THEN sum(w) END AS units,
           CASE WHEN count(*) = count(CASE WHEN small THEN w ELSE 0 END)
                THEN sum(CASE WHEN small THEN w ELSE 0 END) END AS small_units,
           CASE WHEN count(*) = count(area * w) THEN sum(area * w) END AS area,
           CASE WHEN count(*) = count(CASE WHEN small THEN area * w ELSE 0 END)
                THEN sum(CASE WHEN small THEN area * w ELSE 0 END) END AS small_area
    FROM flagged GROUP BY snapshot, x, y
),
limits AS (
    SELECT t.snapshot, t.ano, units AS c1,
           CASE WHEN small_area IS NOT NULL AND units - small_units IS NOT NULL
                THEN greatest(round_even(small_area / 70, 0), units - small_units) END AS c2,
           CASE WHEN area IS NOT NULL AND units IS NOT NULL
                THEN greatest(round_even(95e-2 * area / 70, 0), units) END AS c3
    FROM totals t
    JOIN loc_zone z ON z.x = t.x AND z.y = t.y AND z.zoneamento_grupo = 'EETU'
    LEFT JOIN (SELECT DISTINCT x, y, id_Eixo, NomeTransp, TipoTransp FROM loc_corridor) c ON c.x = t.x AND c.y = t.y
    WHERE t.ano >= 2019
),
summed AS (
    SELECT snapshot, CAST(ano AS INTEGER) AS ano, name,
           CAST(coalesce(sum(v), 0) AS DOUBLE) AS n, count(*) - count(v) AS n_unknown
    FROM (SELECT snapshot, ano, unnest([
              {'name': 'Cenário 1 (regra atual)', 'v': CAST(c1 AS DOUBLE)},
              {'name': 'Cenário 2 (regra proposta)', 'v': CAST(c2 AS DOUBLE)},
              {'name': 'Cenário 3 (regra proposta com mercado adaptado)', 'v': CAST(c3 AS DOUBLE)}], recursive := true)
          FROM limits)
    GROUP BY snapshot, ano, name
)
SELECT make_date(s.snapshot, 12, 31) AS as_of, s.ano, s.name, s.n, s.n_unknown, s.n - p.n AS change
FROM summed s LEFT JOIN summed p ON p.snapshot = s.snapshot - 1 AND p.ano = s.ano AND p.name = s.name
