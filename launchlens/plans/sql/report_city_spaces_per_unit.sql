-- uses: development_rows
SELECT ano, 'SP' AS local, count(DISTINCT id_empreendimento) AS n_empreendimentos,
       CASE WHEN count(*) = count(n_unidades) THEN CAST(sum(n_unidades) AS BIGINT) END AS n_unidades,
       CASE WHEN count(*) = count(vagas) THEN sum(vagas) END AS vagas,
       CASE WHEN count(*) = count(n_unidades) AND count(*) = count(vagas) AND sum(n_unidades) <> 0
            THEN sum(vagas) / sum(n_unidades) END AS vagas_por_unidade
FROM devrows WHERE ano >= 2009 GROUP BY ano
