-- uses: development_rows
SELECT CAST(d AS INTEGER) AS divisor, ano,
       CASE WHEN count(*) = count(n_unidades) THEN CAST(sum(n_unidades) AS DOUBLE) END AS cenario_1,
       CASE WHEN count(*) = count(c2) THEN sum(c2) END AS cenario_2,
       CASE WHEN count(*) = count(c3) THEN sum(c3) END AS cenario_3
FROM (
    SELECT r.ano, r.n_unidades, t.d,
           CASE WHEN round_even(area_util_acima_35m2 / t.d, 0) >= n_unidades - n_unidades_menos_35m2
                THEN round_even(area_util_acima_35m2 / t.d, 0)
                WHEN round_even(area_util_acima_35m2 / t.d, 0) < n_unidades - n_unidades_menos_35m2
                THEN n_unidades - n_unidades_menos_35m2 END AS c2,
           CASE WHEN round_even(95e-2 * area_util / t.d, 0) >= n_unidades THEN round_even(95e-2 * area_util / t.d, 0)
                WHEN round_even(95e-2 * area_util / t.d, 0) < n_unidades THEN n_unidades END AS c3
    FROM devrows r, (VALUES (50.0), (60.0), (70.0), (80.0), (90.0)) t(d)
    WHERE r.ano >= 2019 AND r.zoneamento_grupo = 'EETU'
)
GROUP BY d, ano
