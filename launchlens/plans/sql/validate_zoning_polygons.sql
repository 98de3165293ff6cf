-- uses: zoning_kept
SELECT feature_id, reason IS NULL AS valid, reason, null_zone FROM zoning_validity
