-- uses: development_rows
SELECT zoneamento_grupo, ano, count(*) AS n_empreendimentos,
       CASE WHEN count(*) = count(c1) THEN sum(c1) END AS cenario_1,
       CASE WHEN count(*) = count(c2) THEN sum(c2) END AS cenario_2,
       CASE WHEN count(*) = count(c3) THEN sum(c3) END AS cenario_3
FROM (
    SELECT zoneamento_grupo, ano, CAST(n_unidades AS DOUBLE) AS c1,
           CASE WHEN round_even(area_util_acima_35m2 / 70, 0) >= n_unidades - n_unidades_menos_35m2
                THEN round_even(area_util_acima_35m2 / 70, 0)
                WHEN round_even(area_util_acima_35m2 / 70, 0) < n_unidades - n_unidades_menos_35m2
                THEN n_unidades - n_unidades_menos_35m2 END AS c2,
           CASE WHEN round_even(95e-2 * area_util / 70, 0) >= n_unidades THEN round_even(95e-2 * area_util / 70, 0)
                WHEN round_even(95e-2 * area_util / 70, 0) < n_unidades THEN n_unidades END AS c3
    FROM dev_zone WHERE ano >= 2019
)
GROUP BY zoneamento_grupo, ano
