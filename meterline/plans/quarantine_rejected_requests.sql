-- quarantine_rejected_requests: reference statement in DuckDB SQL over the raw tables,
-- for the reporting date 2026-07-01.
SELECT * FROM (
SELECT 'proprietary' AS source_log,
  CASE WHEN event_timestamp < TIMESTAMP '2023-10-06 00:00:00' THEN 'stale'
       WHEN request_id IS NULL THEN 'missing_request_id' WHEN account_id IS NULL THEN 'missing_account_id'
       WHEN model_variant IS NULL THEN 'missing_model_variant' WHEN input_token IS NULL THEN 'missing_input_token'
       WHEN output_token IS NULL THEN 'missing_output_token' WHEN source_region IS NULL THEN 'missing_source_region'
       WHEN inference_region IS NULL THEN 'missing_inference_region'
       WHEN event_timestamp IS NULL THEN 'missing_event_timestamp' WHEN loaded_at IS NULL THEN 'missing_loaded_at'
  END AS reason, *
FROM inference_user_token_usage_proprietary
UNION ALL
SELECT 'open_source' AS source_log,
  CASE WHEN event_timestamp < TIMESTAMP '2023-10-06 00:00:00' THEN 'stale'
       WHEN request_id IS NULL THEN 'missing_request_id' WHEN account_id IS NULL THEN 'missing_account_id'
       WHEN model_variant IS NULL THEN 'missing_model_variant' WHEN input_token IS NULL THEN 'missing_input_token'
       WHEN output_token IS NULL THEN 'missing_output_token' WHEN source_region IS NULL THEN 'missing_source_region'
       WHEN inference_region IS NULL THEN 'missing_inference_region'
       WHEN event_timestamp IS NULL THEN 'missing_event_timestamp' WHEN loaded_at IS NULL THEN 'missing_loaded_at'
  END AS reason, *
FROM inference_user_token_usage_open_source) WHERE reason IS NOT NULL
