-- uses: current_launches
SELECT CAST(year(data_lanca) AS INTEGER) AS ano, origem, count(*) AS launches,
       CAST(coalesce(sum(num_total_), 0) AS BIGINT) AS n_unidades
FROM cur GROUP BY 1, 2
