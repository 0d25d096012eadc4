-- accepted_values_violations: reference statement in DuckDB SQL over the raw tables,
-- for the reporting date 2026-07-01.
SELECT 'stg_customer_details' AS model_name, 'segment' AS column_name, segment AS value, count(*) AS rows
FROM (SELECT account_id, company_id, company_name, account_name,
  CASE WHEN account_size IS NULL OR trim(account_size, ' ') = '' THEN 'Unknown' ELSE account_size END AS account_size, CASE WHEN segment IS NULL OR trim(segment, ' ') = '' THEN 'Unknown' ELSE segment END AS segment,
  CASE WHEN vertical IS NULL OR trim(vertical, ' ') = '' THEN 'Unknown' ELSE vertical END AS vertical, account_owner, account_email AS email, city, country,
  is_active, cs_score, is_fraud, date_created, date_updated, data_source, loaded_at
FROM customer_details) WHERE is_active = true AND segment NOT IN ('Strategic', 'Commercial', 'Unknown') GROUP BY segment
UNION ALL
SELECT 'stg_customer_details', 'account_size', account_size, count(*)
FROM (SELECT account_id, company_id, company_name, account_name,
  CASE WHEN account_size IS NULL OR trim(account_size, ' ') = '' THEN 'Unknown' ELSE account_size END AS account_size, CASE WHEN segment IS NULL OR trim(segment, ' ') = '' THEN 'Unknown' ELSE segment END AS segment,
  CASE WHEN vertical IS NULL OR trim(vertical, ' ') = '' THEN 'Unknown' ELSE vertical END AS vertical, account_owner, account_email AS email, city, country,
  is_active, cs_score, is_fraud, date_created, date_updated, data_source, loaded_at
FROM customer_details) WHERE account_size NOT IN ('Enterprise', 'Mid-Market', 'SMB', 'Unknown') GROUP BY account_size
UNION ALL
SELECT 'stg_config_model_dimensions', 'inference_scope', inference_scope, count(*)
FROM config_model_dimensions WHERE inference_scope NOT IN ('global', 'regional', 'multi-region') GROUP BY inference_scope
UNION ALL
SELECT 'stg_revenue_account_daily', 'billing_type', billing_type, count(*)
FROM (SELECT account_id, product_sku, model_variant, inference_scope, region AS source_region,
  gross_rev_input_tokens, gross_rev_output_tokens, gross_rev_cache_read_tokens,
  gross_rev_cache_write_tokens,
  CAST(gross_rev_input_tokens + gross_rev_output_tokens + gross_rev_cache_read_tokens
       + gross_rev_cache_write_tokens AS DECIMAL(20,4)) AS total_gross_revenue,
  savings_plan AS savings_plan_amount, discount_amount, currency_code, billing_type,
  revenue_date, snapshot_date, source_file, loaded_at
FROM revenue_account_daily
WHERE revenue_date >= DATE '2023-10-06') WHERE billing_type NOT IN ('pay-as-you-go', 'savings-plan', 'committed-use') GROUP BY billing_type
UNION ALL
SELECT 'stg_quota_customer_rate_limit_requests', 'request_status', status, count(*)
FROM quota_customer_rate_limit_requests WHERE status NOT IN ('pending', 'approved', 'rejected', 'cancelled') GROUP BY status
UNION ALL
SELECT 'stg_model_utilization', 'utilisation_band', utilisation_band, count(*)
FROM (SELECT pod_id, pod_name, instance_id,
  instance_role AS pod_instance_role, model_variant, pod_max_concurrency, actual_concurrency,
  util_ratio AS utilisation_ratio, CAST(round(util_ratio * 100, 2) AS DECIMAL(28,2)) AS utilisation_pct,
  CASE WHEN util_ratio >= 0.90 THEN 'critical' WHEN util_ratio >= 0.75 THEN 'high'
       WHEN util_ratio >= 0.50 THEN 'medium' ELSE 'low' END AS utilisation_band,
  region, status AS pod_status, event_timestamp,
  date_trunc('day', event_timestamp) AS event_date, loaded_at
FROM resource_model_utilization
WHERE event_timestamp >= TIMESTAMP '2023-10-06 00:00:00') WHERE utilisation_ratio IS NOT NULL
  AND utilisation_band NOT IN ('low', 'medium', 'high', 'critical') GROUP BY utilisation_band
