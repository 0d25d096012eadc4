-- active_customer_usage: reference statement in DuckDB SQL over the raw tables,
-- for the reporting date 2026-07-01.
SELECT r.request_id, r.account_id, c.segment, r.total_tokens
FROM (SELECT request_id, account_id, api_name AS api_endpoint, 'proprietary' AS model_type,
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
  AND inference_region IS NOT NULL AND event_timestamp IS NOT NULL AND loaded_at IS NOT NULL) r
JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_id
        ORDER BY loaded_at DESC, date_updated DESC, company_name ASC NULLS LAST) AS rn
      FROM customer_details) WHERE rn = 1 AND is_active) c ON r.account_id = c.account_id
WHERE r.loaded_at >= TIMESTAMP '2026-06-01 00:00:00'
