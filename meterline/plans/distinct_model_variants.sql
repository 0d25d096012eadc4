-- distinct_model_variants: reference statement in DuckDB SQL over the raw tables,
-- for the reporting date 2026-07-01.
SELECT CAST(row_number() OVER (ORDER BY model_variant) AS INTEGER) AS position, model_variant
FROM (SELECT DISTINCT model_variant FROM config_model_dimensions WHERE model_variant IS NOT NULL)
