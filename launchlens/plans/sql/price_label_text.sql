-- uses: development_rows
SELECT ano, 'R$' || replace(replace(replace(format('{:,.2f}', round_even(v, 2)), ',', '#'), '.', ','), '#', '.') AS label
FROM (SELECT ano, CASE WHEN count(*) = count(preco_m2_deflacionado) THEN avg(preco_m2_deflacionado) END AS v
      FROM devrows WHERE ano >= 2009 AND zoneamento_grupo = 'EETU' GROUP BY ano)
WHERE v IS NOT NULL
