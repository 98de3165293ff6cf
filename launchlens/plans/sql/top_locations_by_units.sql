-- uses: current_launches
SELECT CAST(row_number() OVER (ORDER BY n_unidades DESC, x, y) AS INTEGER) AS rank, x, y, n_unidades, n_rows
FROM (SELECT geometry.x AS x, geometry.y AS y, CAST(sum(num_total_) AS BIGINT) AS n_unidades, count(*) AS n_rows
      FROM cur WHERE origem = 'RESIDENCIAL' AND geometry.x IS NOT NULL AND geometry.y IS NOT NULL
        AND num_total_ IS NOT NULL GROUP BY 1, 2)
ORDER BY n_unidades DESC, x, y LIMIT 20
