-- uses: development_rows
SELECT q.ano, q.n,
       min(v.v) FILTER (WHERE v.v BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_low,
       q.q1, q.median, q.q3,
       max(v.v) FILTER (WHERE v.v BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
       count(*) FILTER (WHERE NOT (v.v BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1))) AS n_outliers
FROM (SELECT ano, CASE WHEN n_unidades <> 0 THEN area_util / n_unidades END AS v
      FROM devrows WHERE ano >= 2009 AND zoneamento_grupo = 'EETU') v
JOIN (SELECT ano, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3
      FROM (SELECT ano, CASE WHEN n_unidades <> 0 THEN area_util / n_unidades END AS v
            FROM devrows WHERE ano >= 2009 AND zoneamento_grupo = 'EETU')
      WHERE v BETWEEN 0 AND 200 GROUP BY ano) q ON q.ano = v.ano
WHERE v.v BETWEEN 0 AND 200
GROUP BY q.ano, q.n, q.q1, q.median, q.q3
