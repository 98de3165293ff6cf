-- uses: current_launches
SELECT id, issue FROM (
    SELECT id, 'no_location' AS issue FROM cur WHERE geometry IS NULL OR geometry.x IS NULL OR geometry.y IS NULL
    UNION ALL SELECT id, 'no_date' FROM cur WHERE data_lanca IS NULL
    UNION ALL SELECT id, 'no_units' FROM cur WHERE num_total_ IS NULL OR num_total_ <= 0
    UNION ALL SELECT id, 'bad_area' FROM cur WHERE area_util IS NULL OR isnan(area_util) OR area_util <= 0
    UNION ALL SELECT id, 'bad_spaces' FROM cur WHERE vagas IS NULL OR isnan(vagas) OR vagas < 0
    UNION ALL SELECT id, 'bad_price' FROM cur WHERE preco_unid IS NULL OR preco_unid <= 0
    UNION ALL SELECT id, 'negative_land' FROM cur WHERE area_terre < 0
    UNION ALL SELECT id, 'origin_not_canonical' FROM cur WHERE origem IS NULL OR origem NOT IN ('RESIDENCIAL', 'COMERCIAL')
)
