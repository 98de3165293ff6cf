-- uses: development_rows
SELECT s.sp_nome AS regional, d.ano, count(*) AS n_empreendimentos,
       CASE WHEN count(*) = count(n_unidades) THEN CAST(sum(n_unidades) AS BIGINT) END AS n_unidades,
       CASE WHEN count(*) = count(vagas) THEN sum(vagas) END AS vagas,
       CASE WHEN count(*) = count(n_unidades) AND count(*) = count(vagas) AND sum(n_unidades) <> 0
            THEN sum(vagas) / sum(n_unidades) END AS vagas_por_unidade
FROM dev d LEFT JOIN loc_sub s ON s.x = d.x AND s.y = d.y WHERE d.ano >= 2009 GROUP BY 1, 2
