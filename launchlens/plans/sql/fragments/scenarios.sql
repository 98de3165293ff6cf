-- uses: development_rows
-- Development rows with the parking limit of each rule (rounded half to even before any sum).
devsc AS (
    SELECT *, CAST(n_unidades AS DOUBLE) AS cenario_1,
           CASE WHEN round_even(area_util_acima_35m2 / 70, 0) >= n_unidades - n_unidades_menos_35m2
                THEN round_even(area_util_acima_35m2 / 70, 0)
                WHEN round_even(area_util_acima_35m2 / 70, 0) < n_unidades - n_unidades_menos_35m2
                THEN n_unidades - n_unidades_menos_35m2 END AS cenario_2,
           CASE WHEN round_even(95e-2 * area_util / 70, 0) >= n_unidades THEN round_even(95e-2 * area_util / 70, 0)
                WHEN round_even(95e-2 * area_util / 70, 0) < n_unidades THEN n_unidades END AS cenario_3,
           CASE WHEN round_even(area_util_large / 70, 0) >= n_unidades - n_unidades_menos_35m2
                THEN round_even(area_util_large / 70, 0)
                WHEN round_even(area_util_large / 70, 0) < n_unidades - n_unidades_menos_35m2
                THEN n_unidades - n_unidades_menos_35m2 END AS cenario_2_corrigido
    FROM devrows
)
