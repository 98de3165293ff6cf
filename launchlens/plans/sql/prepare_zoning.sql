-- uses: zoning_kept
SELECT feature_id, zoneamento_ajust, zoneamento_grupo, solo_uso, ca_maximo FROM zoning_kept
