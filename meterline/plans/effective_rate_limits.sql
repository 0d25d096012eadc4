-- effective_rate_limits: reference statement in DuckDB SQL over the raw tables,
-- for the reporting date 2026-07-01.
WITH req AS ((SELECT request_id, account_id, api_name AS api_endpoint, 'proprietary' AS model_type,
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
  AND inference_region IS NOT NULL AND event_timestamp IS NOT NULL AND loaded_at IS NOT NULL)),
routes AS (SELECT DISTINCT account_id, model_variant, inference_scope, source_region FROM req),
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model_variant, inference_scope, source_region
        ORDER BY snapshot_date DESC) AS rn FROM quota_default_rate_limits) WHERE rn = 1),
adj_latest AS (SELECT * FROM (SELECT *, max(snapshot_date) OVER (PARTITION BY account_id, model_variant,
        inference_scope, source_region) AS latest FROM quota_customer_rate_limit_adjustments)
      WHERE snapshot_date = latest AND effective_date <= DATE '2026-07-01'
        AND (expiry_date IS NULL OR expiry_date >= DATE '2026-07-01')),
a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_id, model_variant, inference_scope,
        source_region ORDER BY effective_date DESC, requests_per_minute DESC) AS rn FROM adj_latest) WHERE rn = 1)
SELECT r.account_id, r.model_variant, r.inference_scope, r.source_region,
  CASE WHEN a.account_id IS NOT NULL THEN a.requests_per_minute ELSE d.requests_per_minute END AS rpm_limit,
  CASE WHEN a.account_id IS NOT NULL THEN a.tokens_per_minute ELSE d.tokens_per_minute END AS tpm_limit,
  CASE WHEN a.account_id IS NOT NULL THEN a.tokens_per_day ELSE d.tokens_per_day END AS tpd_limit,
  CASE WHEN a.account_id IS NOT NULL THEN 'adjustment' WHEN d.model_variant IS NOT NULL THEN 'default' END AS limit_source
FROM routes r
LEFT JOIN a ON r.account_id = a.account_id AND r.model_variant = a.model_variant
  AND r.inference_scope = a.inference_scope AND r.source_region = a.source_region
LEFT JOIN d ON r.model_variant = d.model_variant AND r.inference_scope = d.inference_scope
  AND r.source_region = d.source_region
