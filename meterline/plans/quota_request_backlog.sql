-- quota_request_backlog: reference statement in DuckDB SQL over the raw tables,
-- for the reporting date 2026-07-01.
WITH s AS (SELECT account_id,
  limit_type AS request_limit_type, inference_scope, model_variant, source_region,
  requests_per_minute AS requested_rpm, tokens_per_minute AS requested_tpm,
  tokens_per_day AS requested_tpd, status AS request_status, created_by AS request_created_by,
  create_datetime AS request_created_at, last_updated AS request_last_updated_at,
  coalesce(status = 'pending', false) AS is_pending,
  coalesce(status = 'approved', false) AS is_approved,
  coalesce(status = 'rejected', false) AS is_rejected,
  coalesce(status = 'cancelled', false) AS is_cancelled,
  TIMESTAMP '2026-07-01 00:00:00' - create_datetime AS request_age,
  (epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(create_datetime)) / 3600000000.0 AS request_age_hours,
  loaded_at, source_file
FROM quota_customer_rate_limit_requests)
SELECT model_variant, count(*) AS requests, count(*) FILTER (WHERE is_pending) AS pending,
  count(*) FILTER (WHERE is_approved) AS approved, count(*) FILTER (WHERE is_rejected) AS rejected,
  count(*) FILTER (WHERE is_cancelled) AS cancelled,
  count(*) FILTER (WHERE NOT (is_pending OR is_approved OR is_rejected OR is_cancelled)) AS unrecognised,
  max(request_age_hours) FILTER (WHERE is_pending) AS oldest_pending_hours
FROM s GROUP BY model_variant
