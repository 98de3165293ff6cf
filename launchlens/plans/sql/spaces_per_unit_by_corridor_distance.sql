-- uses: corridor_distance
SELECT faixa_distancia, ano, count(*) AS n_empreendimentos,
       CASE WHEN count(*) = count(n_unidades) THEN CAST(sum(n_unidades) AS BIGINT) END AS n_unidades,
       CASE WHEN count(*) = count(vagas) THEN sum(vagas) END AS vagas,
       CASE WHEN count(*) = count(n_unidades) AND sum(n_unidades) <> 0 AND count(*) = count(vagas)
            THEN sum(vagas) / sum(n_unidades) END AS vagas_por_unidade
FROM (
    SELECT d.ano, d.n_unidades, d.vagas,
           CASE WHEN c.distance IS NULL OR isnan(c.distance) THEN 'Sem informação'
                WHEN c.distance = 0 THEN 'Dentro do eixo'
                WHEN c.distance <= 300 THEN 'Até 300 m'
                WHEN c.distance <= 600 THEN '300 a 600 m'
                ELSE 'Mais que 600 m' END AS faixa_distancia
    FROM dev d LEFT JOIN dev_corridor c USING (id_empreendimento)
    WHERE d.ano >= 2009
)
GROUP BY faixa_distancia, ano
