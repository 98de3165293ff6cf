-- uses: scenarios
SELECT ano, name, n FROM (
    SELECT ano, CASE WHEN count(*) = count(cenario_1) THEN sum(cenario_1) END AS c1,
           CASE WHEN count(*) = count(cenario_2) THEN sum(cenario_2) END AS c2,
           CASE WHEN count(*) = count(cenario_3) THEN sum(cenario_3) END AS c3
    FROM devsc WHERE ano >= 2019 AND zoneamento_grupo = 'EETU' GROUP BY ano
) UNPIVOT INCLUDE NULLS (n FOR name IN (c1 AS 'Cenário 1 (regra atual)', c2 AS 'Cenário 2 (regra proposta)',
                                        c3 AS 'Cenário 3 (regra proposta com mercado adaptado)'))
