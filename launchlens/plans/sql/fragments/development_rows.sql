-- uses: current_launches, igpm, locations, residential, developments, polygon_edges, zoning_kept, location_layers
-- Developments with their layer attributes: one row per development and distinct corridor match.
dev_corr AS (
    SELECT DISTINCT x, y, id_Eixo, NomeTransp, TipoTransp FROM loc_corridor
),
devrows AS (
    SELECT d.*, c.id_Eixo, c.NomeTransp, c.TipoTransp,
           z.zoneamento_ajust, z.zoneamento_grupo, z.solo_uso, z.ca_maximo,
           ds.ds_codigo AS id_distrito, ds.ds_nome AS distrito, s.sp_id AS id_regional, s.sp_nome AS regional,
           m.mc_sigla AS macroarea
    FROM dev d
    LEFT JOIN dev_corr c ON c.x = d.x AND c.y = d.y
    LEFT JOIN loc_zone z ON z.x = d.x AND z.y = d.y
    LEFT JOIN loc_district ds ON ds.x = d.x AND ds.y = d.y
    LEFT JOIN loc_sub s ON s.x = d.x AND s.y = d.y
    LEFT JOIN loc_macro m ON m.x = d.x AND m.y = d.y
),
dev_zone AS (
    SELECT d.*, z.zoneamento_grupo FROM dev d LEFT JOIN loc_zone z ON z.x = d.x AND z.y = d.y
)
