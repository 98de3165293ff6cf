-- uses: developments
SELECT ano, 'SP' AS local, count(*) AS n_empreendimentos,
       CASE WHEN count(*) = count(n_unidades) THEN CAST(sum(n_unidades) AS BIGINT) END AS n_unidades,
       CASE WHEN count(*) = count(vagas) THEN sum(vagas) END AS vagas,
       CASE WHEN count(*) = count(n_unidades) AND sum(n_unidades) <> 0 AND count(*) = count(vagas)
            THEN sum(vagas) / sum(n_unidades) END AS vagas_por_unidade
FROM dev WHERE ano >= 2009 GROUP BY ano
