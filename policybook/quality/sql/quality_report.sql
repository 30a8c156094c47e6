FROM ${quality_raw_layer}
UNION ALL FROM ${quality_staging_layer}
UNION ALL FROM ${quality_mart_layer}
