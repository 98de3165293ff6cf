-- uses: current_launches, igpm, locations, polygon_edges, zoning_kept, location_layers
-- Every current launch with location id, address flag, real price, year, area band and zone.
lt AS (
    SELECT c.*, l.id_empreendimento, l.endereco_duplicado,
           CASE WHEN g.value <> 0 THEN c.preco_unid * (SELECT base FROM igpm_base) / g.value END AS preco_deflacionado,
           CAST(year(c.data_lanca) AS INTEGER) AS ano,
           CASE WHEN isnan(c.area_util) THEN NULL WHEN c.area_util < 35 THEN 'Menos que 35m²'
                WHEN c.area_util >= 35 THEN 'Mais que 35m²' END AS fx_area_util,
           z.zoneamento_ajust, z.zoneamento_grupo, z.solo_uso, z.ca_maximo
    FROM cur c
    LEFT JOIN loc l ON l.x = c.geometry.x AND l.y = c.geometry.y
    LEFT JOIN loc_zone z ON z.x = c.geometry.x AND z.y = c.geometry.y
    LEFT JOIN igpm g ON g.month = CAST(date_trunc('month', c.data_lanca) - INTERVAL 1 MONTH AS DATE)
)
