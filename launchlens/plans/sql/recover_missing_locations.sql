-- uses: current_launches
, keyed AS (
    SELECT id, geometry.x AS x, geometry.y AS y,
           nullif(regexp_replace(strip_accents(upper(endereco)), '[^\p{L}\p{N}]', '', 'g'), '') AS address
    FROM cur
)
SELECT m.id, count(DISTINCT {'x': p.x, 'y': p.y}) FILTER (p.x IS NOT NULL) AS n_points,
       CASE WHEN count(DISTINCT {'x': p.x, 'y': p.y}) FILTER (p.x IS NOT NULL) = 1 THEN max(p.x) END AS x,
       CASE WHEN count(DISTINCT {'x': p.x, 'y': p.y}) FILTER (p.x IS NOT NULL) = 1 THEN max(p.y) END AS y
FROM keyed m LEFT JOIN keyed p ON p.address = m.address AND p.x IS NOT NULL AND p.y IS NOT NULL
WHERE m.x IS NULL OR m.y IS NULL
GROUP BY m.id
