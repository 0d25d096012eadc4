-- table_row_counts: reference statement in DuckDB SQL over the raw tables,
-- for the reporting date 2026-07-01.
SELECT 'region_mapping' AS table_name, count(*) AS row_count FROM region_mapping
UNION ALL
SELECT 'config_model_dimensions' AS table_name, count(*) AS row_count FROM config_model_dimensions
UNION ALL
SELECT 'config_model_region_availability' AS table_name, count(*) AS row_count FROM config_model_region_availability
UNION ALL
SELECT 'quota_default_rate_limits' AS table_name, count(*) AS row_count FROM quota_default_rate_limits
UNION ALL
SELECT 'customer_details' AS table_name, count(*) AS row_count FROM customer_details
UNION ALL
SELECT 'inference_user_token_usage_proprietary' AS table_name, count(*) AS row_count FROM inference_user_token_usage_proprietary
UNION ALL
SELECT 'inference_user_token_usage_open_source' AS table_name, count(*) AS row_count FROM inference_user_token_usage_open_source
UNION ALL
SELECT 'revenue_account_daily' AS table_name, count(*) AS row_count FROM revenue_account_daily
UNION ALL
SELECT 'resource_accelerator_inventory' AS table_name, count(*) AS row_count FROM resource_accelerator_inventory
UNION ALL
SELECT 'resource_model_utilization' AS table_name, count(*) AS row_count FROM resource_model_utilization
UNION ALL
SELECT 'quota_customer_rate_limit_adjustments' AS table_name, count(*) AS row_count FROM quota_customer_rate_limit_adjustments
UNION ALL
SELECT 'quota_customer_rate_limit_requests' AS table_name, count(*) AS row_count FROM quota_customer_rate_limit_requests
