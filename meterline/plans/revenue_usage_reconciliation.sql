-- revenue_usage_reconciliation: reference statement in DuckDB SQL over the raw tables,
-- for the reporting date 2026-07-01.
WITH r AS (SELECT account_id, month_start_date, total_net_revenue FROM (WITH fact AS (SELECT r.account_id, cu.company_name, cu.segment, cu.vertical, cu.account_size,
  r.model_variant, md.model_family, md.model_publisher, r.source_region, rm.territory,
  rm.govcloud, r.product_sku, r.inference_scope, r.billing_type, r.gross_rev_input_tokens,
  r.gross_rev_output_tokens, r.gross_rev_cache_read_tokens, r.gross_rev_cache_write_tokens,
  r.total_gross_revenue, r.savings_plan_amount, r.discount_amount,
  CAST(r.total_gross_revenue - coalesce(r.savings_plan_amount, 0)
       - coalesce(r.discount_amount, 0) AS DECIMAL(22,4)) AS net_revenue,
  r.revenue_date, r.snapshot_date, r.currency_code, r.loaded_at
FROM (SELECT account_id, product_sku, model_variant, inference_scope, region AS source_region,
  gross_rev_input_tokens, gross_rev_output_tokens, gross_rev_cache_read_tokens,
  gross_rev_cache_write_tokens,
  CAST(gross_rev_input_tokens + gross_rev_output_tokens + gross_rev_cache_read_tokens
       + gross_rev_cache_write_tokens AS DECIMAL(20,4)) AS total_gross_revenue,
  savings_plan AS savings_plan_amount, discount_amount, currency_code, billing_type,
  revenue_date, snapshot_date, source_file, loaded_at
FROM revenue_account_daily
WHERE revenue_date >= DATE '2023-10-06') r
LEFT JOIN (SELECT * EXCLUDE (rn) FROM (
  SELECT c.*, row_number() OVER (PARTITION BY account_id
    ORDER BY loaded_at DESC, date_updated DESC, company_name ASC NULLS LAST) AS rn
  FROM (SELECT account_id, company_id, company_name, account_name,
  CASE WHEN account_size IS NULL OR trim(account_size, ' ') = '' THEN 'Unknown' ELSE account_size END AS account_size, CASE WHEN segment IS NULL OR trim(segment, ' ') = '' THEN 'Unknown' ELSE segment END AS segment,
  CASE WHEN vertical IS NULL OR trim(vertical, ' ') = '' THEN 'Unknown' ELSE vertical END AS vertical, account_owner, account_email AS email, city, country,
  is_active, cs_score, is_fraud, date_created, date_updated, data_source, loaded_at
FROM customer_details) c) WHERE rn = 1) cu ON r.account_id = cu.account_id
LEFT JOIN (SELECT model_variant, model_family, publisher_name AS model_publisher FROM (
  SELECT *, row_number() OVER (PARTITION BY model_variant ORDER BY snapshot_date DESC) AS rn
  FROM config_model_dimensions) WHERE rn = 1) md ON r.model_variant = md.model_variant
LEFT JOIN region_mapping rm ON r.source_region = rm.source_region),
g AS (
  SELECT account_id, company_name, segment, vertical, account_size, CAST(date_trunc('month', revenue_date) AS DATE) AS month_start_date,
    sum(total_gross_revenue) AS total_gross_revenue, sum(net_revenue) AS total_net_revenue,
    count(DISTINCT revenue_date) AS active_days,
    CAST(CASE WHEN (count(net_revenue)) = 0 THEN NULL ELSE CAST((CASE WHEN ((sum(net_revenue)) < 0) <> ((count(net_revenue)) < 0) THEN -1 ELSE 1 END) * ((2 * abs(CAST((sum(net_revenue)) * 10000 AS HUGEINT)) * 100 + abs(CAST((count(net_revenue)) * 10000 AS HUGEINT))) // (2 * abs(CAST((count(net_revenue)) * 10000 AS HUGEINT)))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(20,2)) END AS DECIMAL(28,2)) AS avg_daily_net_revenue,
    max(net_revenue) AS max_daily_net_revenue, min(net_revenue) AS min_daily_net_revenue
  FROM fact GROUP BY ALL)
SELECT account_id, company_name, segment, vertical, account_size, month_start_date,
  CAST(last_day(month_start_date) AS DATE) AS month_end_date, CAST(total_gross_revenue AS DECIMAL(30,4)) AS total_gross_revenue, CAST(total_net_revenue AS DECIMAL(32,4)) AS total_net_revenue, active_days, avg_daily_net_revenue, max_daily_net_revenue, min_daily_net_revenue, CAST(lag(total_gross_revenue) OVER (PARTITION BY account_id ORDER BY month_start_date) AS DECIMAL(30,4)) AS prior_month_gross_revenue, CAST(lag(total_net_revenue) OVER (PARTITION BY account_id ORDER BY month_start_date) AS DECIMAL(32,4)) AS prior_month_net_revenue, CAST(total_gross_revenue - lag(total_gross_revenue) OVER (PARTITION BY account_id ORDER BY month_start_date) AS DECIMAL(31,4)) AS mom_gross_revenue_change, CAST(total_net_revenue - lag(total_net_revenue) OVER (PARTITION BY account_id ORDER BY month_start_date) AS DECIMAL(33,4)) AS mom_net_revenue_change, CASE WHEN lag(total_gross_revenue) OVER (PARTITION BY account_id ORDER BY month_start_date) > 0 THEN CAST(CASE WHEN (lag(total_gross_revenue) OVER (PARTITION BY account_id ORDER BY month_start_date)) = 0 THEN NULL ELSE CAST((CASE WHEN ((total_gross_revenue - lag(total_gross_revenue) OVER (PARTITION BY account_id ORDER BY month_start_date)) < 0) <> ((lag(total_gross_revenue) OVER (PARTITION BY account_id ORDER BY month_start_date)) < 0) THEN -1 ELSE 1 END) * ((2 * abs(CAST((total_gross_revenue - lag(total_gross_revenue) OVER (PARTITION BY account_id ORDER BY month_start_date)) * 1000000 AS HUGEINT)) * 100 + abs(CAST((lag(total_gross_revenue) OVER (PARTITION BY account_id ORDER BY month_start_date)) * 10000 AS HUGEINT))) // (2 * abs(CAST((lag(total_gross_revenue) OVER (PARTITION BY account_id ORDER BY month_start_date)) * 10000 AS HUGEINT)))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(20,2)) END AS DECIMAL(28,2)) END AS mom_gross_revenue_pct_change, CASE WHEN lag(total_net_revenue) OVER (PARTITION BY account_id ORDER BY month_start_date) > 0 THEN CAST(CASE WHEN (lag(total_net_revenue) OVER (PARTITION BY account_id ORDER BY month_start_date)) = 0 THEN NULL ELSE CAST((CASE WHEN ((total_net_revenue - lag(total_net_revenue) OVER (PARTITION BY account_id ORDER BY month_start_date)) < 0) <> ((lag(total_net_revenue) OVER (PARTITION BY account_id ORDER BY month_start_date)) < 0) THEN -1 ELSE 1 END) * ((2 * abs(CAST((total_net_revenue - lag(total_net_revenue) OVER (PARTITION BY account_id ORDER BY month_start_date)) * 1000000 AS HUGEINT)) * 100 + abs(CAST((lag(total_net_revenue) OVER (PARTITION BY account_id ORDER BY month_start_date)) * 10000 AS HUGEINT))) // (2 * abs(CAST((lag(total_net_revenue) OVER (PARTITION BY account_id ORDER BY month_start_date)) * 10000 AS HUGEINT)))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(20,2)) END AS DECIMAL(28,2)) END AS mom_net_revenue_pct_change
FROM g) WHERE account_id IS NOT NULL),
u AS (SELECT account_id, CAST(date_trunc('month', minute_timestamp) AS DATE) AS month_start_date,
    CAST(sum(total_tokens) AS BIGINT) AS total_tokens, CAST(sum(request_count) AS BIGINT) AS total_requests
    FROM (SELECT r.account_id,
  coalesce(cu.company_name, 'Unknown') AS company_name, coalesce(cu.segment, 'Unknown') AS segment,
  coalesce(cu.vertical, 'Unknown') AS vertical, coalesce(cu.account_size, 'Unknown') AS account_size,
  r.model_variant, r.model_type, md.model_family, md.model_publisher, r.source_region,
  r.inference_region, r.inference_scope, r.traffic_type, rm.territory, rm.govcloud,
  r.minute_timestamp, CAST(r.minute_timestamp AS DATE) AS event_date,
  count(*) AS request_count, sum(r.input_tokens) AS input_tokens,
  sum(r.output_tokens) AS output_tokens, sum(r.cache_read_tokens) AS cache_read_tokens,
  sum(r.cache_write_tokens) AS cache_write_tokens, sum(r.total_tokens) AS total_tokens,
  count(*) FILTER (WHERE r.is_error) AS error_count,
  CAST(CASE WHEN (count(*)) = 0 THEN NULL ELSE CAST((CASE WHEN ((count(*) FILTER (WHERE r.is_error)) < 0) <> ((count(*)) < 0) THEN -1 ELSE 1 END) * ((2 * abs(CAST((count(*) FILTER (WHERE r.is_error)) * 100 AS HUGEINT)) * 100 + abs(CAST((count(*)) * 1 AS HUGEINT))) // (2 * abs(CAST((count(*)) * 1 AS HUGEINT)))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(20,2)) END AS DECIMAL(28,2)) AS error_rate_pct,
  max(r.loaded_at) AS loaded_at
FROM ((SELECT request_id, account_id, api_name AS api_endpoint, 'proprietary' AS model_type,
  model_variant, input_token AS input_tokens, output_token AS output_tokens,
  coalesce(cache_read_token, 0) AS cache_read_tokens,
  coalesce(cache_write_token, 0) AS cache_write_tokens,
  input_token + output_token + coalesce(cache_read_token, 0) + coalesce(cache_write_token, 0)
    AS total_tokens,
  source_region, inference_region, inference_scope, traffic_type, latency_ms, error_code,
  error_code IS NOT NULL AS is_error, event_timestamp, local_timestamp,
  date_trunc('minute', event_timestamp) AS minute_timestamp,
  date_trunc('hour', event_timestamp) AS hour_timestamp,
  CAST(event_timestamp AS DATE) AS event_date, loaded_at
FROM inference_user_token_usage_proprietary
WHERE event_timestamp >= TIMESTAMP '2023-10-06 00:00:00'
  AND request_id IS NOT NULL AND account_id IS NOT NULL AND model_variant IS NOT NULL
  AND input_token IS NOT NULL AND output_token IS NOT NULL AND source_region IS NOT NULL
  AND inference_region IS NOT NULL AND event_timestamp IS NOT NULL AND loaded_at IS NOT NULL)
UNION ALL (SELECT request_id, account_id, api_name AS api_endpoint, 'open_source' AS model_type,
  model_variant, input_token AS input_tokens, output_token AS output_tokens,
  coalesce(cache_read_token, 0) AS cache_read_tokens,
  coalesce(cache_write_token, 0) AS cache_write_tokens,
  input_token + output_token + coalesce(cache_read_token, 0) + coalesce(cache_write_token, 0)
    AS total_tokens,
  source_region, inference_region, inference_scope, traffic_type, latency_ms, error_code,
  error_code IS NOT NULL AS is_error, event_timestamp, local_timestamp,
  date_trunc('minute', event_timestamp) AS minute_timestamp,
  date_trunc('hour', event_timestamp) AS hour_timestamp,
  CAST(event_timestamp AS DATE) AS event_date, loaded_at
FROM inference_user_token_usage_open_source
WHERE event_timestamp >= TIMESTAMP '2023-10-06 00:00:00'
  AND request_id IS NOT NULL AND account_id IS NOT NULL AND model_variant IS NOT NULL
  AND input_token IS NOT NULL AND output_token IS NOT NULL AND source_region IS NOT NULL
  AND inference_region IS NOT NULL AND event_timestamp IS NOT NULL AND loaded_at IS NOT NULL)) r
LEFT JOIN (SELECT * EXCLUDE (rn) FROM (
  SELECT c.*, row_number() OVER (PARTITION BY account_id
    ORDER BY loaded_at DESC, date_updated DESC, company_name ASC NULLS LAST) AS rn
  FROM (SELECT account_id, company_id, company_name, account_name,
  CASE WHEN account_size IS NULL OR trim(account_size, ' ') = '' THEN 'Unknown' ELSE account_size END AS account_size, CASE WHEN segment IS NULL OR trim(segment, ' ') = '' THEN 'Unknown' ELSE segment END AS segment,
  CASE WHEN vertical IS NULL OR trim(vertical, ' ') = '' THEN 'Unknown' ELSE vertical END AS vertical, account_owner, account_email AS email, city, country,
  is_active, cs_score, is_fraud, date_created, date_updated, data_source, loaded_at
FROM customer_details) c) WHERE rn = 1) cu ON r.account_id = cu.account_id
LEFT JOIN (SELECT model_variant, model_family, publisher_name AS model_publisher FROM (
  SELECT *, row_number() OVER (PARTITION BY model_variant ORDER BY snapshot_date DESC) AS rn
  FROM config_model_dimensions) WHERE rn = 1) md ON r.model_variant = md.model_variant
LEFT JOIN region_mapping rm ON r.source_region = rm.source_region
GROUP BY ALL) WHERE account_id IS NOT NULL GROUP BY ALL)
SELECT coalesce(r.account_id, u.account_id) AS account_id,
  coalesce(r.month_start_date, u.month_start_date) AS month_start_date,
  r.total_net_revenue, u.total_tokens, u.total_requests,
  CAST(CASE WHEN (u.total_tokens) = 0 THEN NULL ELSE CAST((CASE WHEN ((r.total_net_revenue) < 0) <> ((u.total_tokens) < 0) THEN -1 ELSE 1 END) * ((2 * abs(CAST((r.total_net_revenue) * 10000000000 AS HUGEINT)) * 10000 + abs(CAST((u.total_tokens) * 10000 AS HUGEINT))) // (2 * abs(CAST((u.total_tokens) * 10000 AS HUGEINT)))) AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(20,4)) END AS DECIMAL(28,4)) AS net_revenue_per_million_tokens
FROM r FULL OUTER JOIN u ON r.account_id = u.account_id AND r.month_start_date = u.month_start_date
