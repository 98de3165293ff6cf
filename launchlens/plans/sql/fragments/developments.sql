-- uses: current_launches, igpm, locations, residential
-- One row per residential development with every rolled-up measure.
res_flags AS (
    SELECT *, coalesce(95e-2 * area < 35, false) AS small, coalesce(95e-2 * area >= 35, false) AS large
    FROM res
),
firsts AS (
    SELECT x, y, nome_empre AS empreendimento, upper(endereco) AS endereco
    FROM (SELECT *, row_number() OVER (PARTITION BY x, y ORDER BY received_at, id) AS rn FROM res) WHERE rn = 1
),
agents AS (
    SELECT x, y, agente
    FROM (SELECT *, row_number() OVER (PARTITION BY x, y ORDER BY received_at, id) AS rn
          FROM res WHERE agente IS NOT NULL) WHERE rn = 1
),
spread AS (
    SELECT r.x, r.y,
           CASE WHEN m.sw > 1 THEN sqrt(sum(r.w * (r.area - m.m) * (r.area - m.m)) / (m.sw - 1)) END AS area_util_dp
    FROM res r
    JOIN (SELECT x, y, sum(w) AS sw, sum(w * area) / sum(w) AS m
          FROM res WHERE area IS NOT NULL AND w IS NOT NULL GROUP BY x, y HAVING sum(w) > 1) m
      ON r.x = m.x AND r.y = m.y
    WHERE r.area IS NOT NULL AND r.w IS NOT NULL
    GROUP BY r.x, r.y, m.sw
),
sums AS (
    SELECT x, y, count(*) AS n_rows,
        CASE WHEN count(*) = count(data_lanca) THEN min(data_lanca) END AS data_lancamento,
        CASE WHEN count(*) = count(data_lanca) THEN max(data_lanca) END AS data_lancamento_ult,
        CASE WHEN count(*) = count(w) THEN CAST(sum(w) AS BIGINT) END AS n_unidades,
        CASE WHEN count(*) = count(CASE WHEN small THEN w ELSE 0 END)
             THEN CAST(sum(CASE WHEN small THEN w ELSE 0 END) AS BIGINT) END AS n_unidades_menos_35m2,
        CASE WHEN count(*) = count(w) THEN avg(w) END AS n_unidades_media,
        CASE WHEN count(*) = count(vagas * w) THEN sum(vagas * w) END AS vagas,
        CASE WHEN count(*) = count(CASE WHEN small THEN vagas * w ELSE 0 END)
             THEN sum(CASE WHEN small THEN vagas * w ELSE 0 END) END AS vagas_menos_35m2,
        CASE WHEN count(*) = count(land) THEN sum(land) END AS area_terreno,
        CASE WHEN count(*) = count(area * w) THEN sum(area * w) END AS area_util,
        CASE WHEN count(*) = count(area_total * w) THEN sum(area_total * w) END AS area_total,
        CASE WHEN count(*) = count(CASE WHEN small THEN area * w ELSE 0 END)
             THEN sum(CASE WHEN small THEN area * w ELSE 0 END) END AS area_util_acima_35m2,
        CASE WHEN count(*) = count(CASE WHEN large THEN area * w ELSE 0 END)
             THEN sum(CASE WHEN large THEN area * w ELSE 0 END) END AS area_util_large,
        CASE WHEN count(*) = count(w * price) THEN sum(w * price) END AS vgv,
        CASE WHEN count(*) = count(w * real_price) THEN sum(w * real_price) END AS vgv_deflacionado
    FROM res_flags GROUP BY x, y
),
dev AS (
    SELECT l.id_empreendimento, s.x, s.y, f.empreendimento, f.endereco, a.agente,
           CASE WHEN a.agente IS NULL THEN NULL WHEN contains(a.agente, 'CEF') THEN 'CEF' ELSE 'SFH/SBPE' END AS agente_ajust,
           s.data_lancamento, s.data_lancamento_ult, CAST(year(s.data_lancamento_ult) AS INTEGER) AS ano,
           s.n_unidades, s.n_unidades_menos_35m2, s.n_unidades_media, s.vagas, s.vagas_menos_35m2,
           s.area_terreno, s.area_util, s.area_total, s.area_util_acima_35m2, s.area_util_large,
           CASE WHEN s.n_unidades <> 0 THEN s.area_util / s.n_unidades END AS area_util_media,
           sp.area_util_dp,
           CASE WHEN s.n_unidades <> 0 THEN s.area_terreno / s.n_unidades END AS cota_parte,
           s.vgv, CASE WHEN s.area_util <> 0 THEN s.vgv / s.area_util END AS preco_m2,
           s.vgv_deflacionado,
           CASE WHEN s.area_util <> 0 THEN s.vgv_deflacionado / s.area_util END AS preco_m2_deflacionado
    FROM sums s
    JOIN loc l ON l.x = s.x AND l.y = s.y
    LEFT JOIN firsts f ON f.x = s.x AND f.y = s.y
    LEFT JOIN agents a ON a.x = s.x AND a.y = s.y
    LEFT JOIN spread sp ON sp.x = s.x AND sp.y = s.y
)
