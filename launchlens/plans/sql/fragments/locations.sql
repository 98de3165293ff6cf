-- uses: current_launches
-- One row per exact location of the current feed with its dense id and address count.
loc AS (
    SELECT x, y,
           dense_rank() OVER (ORDER BY x, y) AS id_empreendimento,
           n_rows, n_addresses, n_addresses >= 2 AS endereco_duplicado
    FROM (
        SELECT geometry.x AS x, geometry.y AS y, count(*) AS n_rows,
               count(DISTINCT upper(endereco)) + max(CASE WHEN endereco IS NULL THEN 1 ELSE 0 END) AS n_addresses
        FROM cur
        WHERE geometry.x IS NOT NULL AND geometry.y IS NOT NULL
        GROUP BY 1, 2
    )
)
