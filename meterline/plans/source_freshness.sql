-- source_freshness: reference statement in DuckDB SQL over the raw tables,
-- for the reporting date 2026-07-01.
SELECT 'customer_details' AS source_name, max(loaded_at) AS max_loaded_at,
  (epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(max(loaded_at))) / 3600000000.0 AS age_hours,
  30 AS warn_after_days, 60 AS error_after_days,
  CASE WHEN (epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(max(loaded_at))) / 3600000000.0 > 60 * 24 THEN 'error'
       WHEN (epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(max(loaded_at))) / 3600000000.0 > 30 * 24 THEN 'warn'
       ELSE 'pass' END AS status
FROM customer_details
UNION ALL
SELECT 'inference_user_token_usage_proprietary' AS source_name, max(loaded_at) AS max_loaded_at,
  (epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(max(loaded_at))) / 3600000000.0 AS age_hours,
  6 AS warn_after_days, 12 AS error_after_days,
  CASE WHEN (epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(max(loaded_at))) / 3600000000.0 > 12 * 24 THEN 'error'
       WHEN (epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(max(loaded_at))) / 3600000000.0 > 6 * 24 THEN 'warn'
       ELSE 'pass' END AS status
FROM inference_user_token_usage_proprietary
UNION ALL
SELECT 'inference_user_token_usage_open_source' AS source_name, max(loaded_at) AS max_loaded_at,
  (epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(max(loaded_at))) / 3600000000.0 AS age_hours,
  6 AS warn_after_days, 12 AS error_after_days,
  CASE WHEN (epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(max(loaded_at))) / 3600000000.0 > 12 * 24 THEN 'error'
       WHEN (epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(max(loaded_at))) / 3600000000.0 > 6 * 24 THEN 'warn'
       ELSE 'pass' END AS status
FROM inference_user_token_usage_open_source
UNION ALL
SELECT 'revenue_account_daily' AS source_name, max(loaded_at) AS max_loaded_at,
  (epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(max(loaded_at))) / 3600000000.0 AS age_hours,
  25 AS warn_after_days, 49 AS error_after_days,
  CASE WHEN (epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(max(loaded_at))) / 3600000000.0 > 49 * 24 THEN 'error'
       WHEN (epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(max(loaded_at))) / 3600000000.0 > 25 * 24 THEN 'warn'
       ELSE 'pass' END AS status
FROM revenue_account_daily
UNION ALL
SELECT 'resource_accelerator_inventory' AS source_name, max(loaded_at) AS max_loaded_at,
  (epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(max(loaded_at))) / 3600000000.0 AS age_hours,
  24 AS warn_after_days, 48 AS error_after_days,
  CASE WHEN (epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(max(loaded_at))) / 3600000000.0 > 48 * 24 THEN 'error'
       WHEN (epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(max(loaded_at))) / 3600000000.0 > 24 * 24 THEN 'warn'
       ELSE 'pass' END AS status
FROM resource_accelerator_inventory
UNION ALL
SELECT 'resource_model_utilization' AS source_name, max(loaded_at) AS max_loaded_at,
  (epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(max(loaded_at))) / 3600000000.0 AS age_hours,
  24 AS warn_after_days, 48 AS error_after_days,
  CASE WHEN (epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(max(loaded_at))) / 3600000000.0 > 48 * 24 THEN 'error'
       WHEN (epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(max(loaded_at))) / 3600000000.0 > 24 * 24 THEN 'warn'
       ELSE 'pass' END AS status
FROM resource_model_utilization
UNION ALL
SELECT 'quota_default_rate_limits' AS source_name, max(loaded_at) AS max_loaded_at,
  (epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(max(loaded_at))) / 3600000000.0 AS age_hours,
  70 AS warn_after_days, 140 AS error_after_days,
  CASE WHEN (epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(max(loaded_at))) / 3600000000.0 > 140 * 24 THEN 'error'
       WHEN (epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(max(loaded_at))) / 3600000000.0 > 70 * 24 THEN 'warn'
       ELSE 'pass' END AS status
FROM quota_default_rate_limits
UNION ALL
SELECT 'quota_customer_rate_limit_adjustments' AS source_name, max(loaded_at) AS max_loaded_at,
  (epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(max(loaded_at))) / 3600000000.0 AS age_hours,
  24 AS warn_after_days, 48 AS error_after_days,
  CASE WHEN (epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(max(loaded_at))) / 3600000000.0 > 48 * 24 THEN 'error'
       WHEN (epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(max(loaded_at))) / 3600000000.0 > 24 * 24 THEN 'warn'
       ELSE 'pass' END AS status
FROM quota_customer_rate_limit_adjustments
UNION ALL
SELECT 'quota_customer_rate_limit_requests' AS source_name, max(loaded_at) AS max_loaded_at,
  (epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(max(loaded_at))) / 3600000000.0 AS age_hours,
  24 AS warn_after_days, 48 AS error_after_days,
  CASE WHEN (epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(max(loaded_at))) / 3600000000.0 > 48 * 24 THEN 'error'
       WHEN (epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(max(loaded_at))) / 3600000000.0 > 24 * 24 THEN 'warn'
       ELSE 'pass' END AS status
FROM quota_customer_rate_limit_requests
