-- uses: development_rows
SELECT d.id_empreendimento, c.id_Eixo, c.NomeTransp, c.TipoTransp, count(*) AS copies
FROM dev d JOIN loc_corridor c ON c.x = d.x AND c.y = d.y
GROUP BY 1, 2, 3, 4 HAVING count(*) > 1
