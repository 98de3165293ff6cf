-- uses: development_rows
SELECT id_Eixo, ano, min(NomeTransp) AS NomeTransp, min(TipoTransp) AS TipoTransp, count(*) AS n_empreendimentos,
       CASE WHEN count(*) = count(n_unidades) THEN CAST(sum(n_unidades) AS BIGINT) END AS n_unidades,
       CASE WHEN count(*) = count(vagas) THEN sum(vagas) END AS vagas
FROM (SELECT DISTINCT d.id_empreendimento, d.ano, d.n_unidades, d.vagas, c.id_Eixo, c.NomeTransp, c.TipoTransp
      FROM dev d JOIN loc_corridor c ON c.x = d.x AND c.y = d.y WHERE d.ano >= 2009)
GROUP BY id_Eixo, ano
