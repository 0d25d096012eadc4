-- model_performance_monthly: reference statement in DuckDB SQL over the raw tables,
-- for the reporting date 2026-07-01.
WITH revenue AS (
  SELECT *, CAST(date_trunc('month', revenue_date) AS DATE) AS month_start_date,
    gross_rev_input_tokens + gross_rev_output_tokens + gross_rev_cache_read_tokens + gross_rev_cache_write_tokens AS gross,
    gross - coalesce(savings_plan, 0) - coalesce(discount_amount, 0) AS net
  FROM revenue_account_daily WHERE revenue_date >= DATE '2023-10-06'),
requests AS (
  SELECT *, date_trunc('minute', event_timestamp) AS minute_timestamp,
    CAST(date_trunc('month', event_timestamp) AS DATE) AS month_start_date,
    input_token + output_token + coalesce(cache_read_token, 0) + coalesce(cache_write_token, 0) AS tokens
  FROM (SELECT * FROM inference_user_token_usage_proprietary
        UNION ALL BY NAME SELECT * FROM inference_user_token_usage_open_source)
  WHERE event_timestamp >= TIMESTAMP '2023-10-06 00:00:00' AND request_id IS NOT NULL AND account_id IS NOT NULL
    AND model_variant IS NOT NULL AND input_token IS NOT NULL AND output_token IS NOT NULL
    AND source_region IS NOT NULL AND inference_region IS NOT NULL AND loaded_at IS NOT NULL),
load AS (SELECT model_variant, month_start_date, minute_timestamp, count(*) AS n, sum(tokens) AS tokens,
    count(error_code) AS errors FROM requests GROUP BY ALL),
usage AS (SELECT model_variant, month_start_date, CAST(sum(n) AS BIGINT) AS n, CAST(sum(tokens) AS BIGINT) AS tokens,
    CAST(sum(errors) AS BIGINT) AS errors, max(n) AS peak_rpm, CAST(max(tokens) AS BIGINT) AS peak_tpm FROM load GROUP BY ALL),
money AS (SELECT model_variant, month_start_date, sum(net) AS net FROM revenue GROUP BY ALL),
pods AS (SELECT model_variant, CAST(date_trunc('month', event_timestamp) AS DATE) AS month_start_date, count(*) AS readings,
    count(util_ratio) AS known, sum(util_ratio) * 10000 AS ratios, count(*) FILTER (WHERE util_ratio >= 0.9) AS critical
  FROM resource_model_utilization WHERE event_timestamp >= TIMESTAMP '2023-10-06 00:00:00' GROUP BY ALL),
fleet AS (SELECT model_variant, CAST(date_trunc('month', event_timestamp) AS DATE) AS month_start_date,
    sum(used_instances) FILTER (WHERE warmpool_instances IS NOT NULL) AS used, sum(used_instances + warmpool_instances) AS held
  FROM resource_model_instance_allocation WHERE event_timestamp >= TIMESTAMP '2023-10-06 00:00:00' GROUP BY ALL),
keys AS (SELECT model_variant, month_start_date FROM usage UNION SELECT model_variant, month_start_date FROM money
  UNION SELECT model_variant, month_start_date FROM pods UNION SELECT model_variant, month_start_date FROM fleet)
SELECT k.model_variant, k.month_start_date, net AS total_net_revenue, n AS total_requests, u.tokens AS total_tokens,
  CASE WHEN n <> 0 THEN CAST(sign(errors) * sign(n) * ((20000 * abs(CAST(errors AS HUGEINT)) + abs(CAST(n AS HUGEINT)))
    // (2 * abs(CAST(n AS HUGEINT)))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(20,2)) END AS error_rate_pct, peak_rpm, peak_tpm,
  CASE WHEN (known * 10000) <> 0 THEN CAST(sign(ratios) * sign((known * 10000)) * ((20000 * abs(CAST(ratios AS HUGEINT)) + abs(CAST((known * 10000) AS HUGEINT)))
    // (2 * abs(CAST((known * 10000) AS HUGEINT)))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(20,2)) END AS avg_utilisation_pct,
  CASE WHEN readings <> 0 THEN CAST(sign(critical) * sign(readings) * ((20000 * abs(CAST(critical AS HUGEINT)) + abs(CAST(readings AS HUGEINT)))
    // (2 * abs(CAST(readings AS HUGEINT)))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(20,2)) END AS critical_readings_pct,
  CASE WHEN held <> 0 THEN CAST(sign(used) * sign(held) * ((20000 * abs(CAST(used AS HUGEINT)) + abs(CAST(held AS HUGEINT)))
    // (2 * abs(CAST(held AS HUGEINT)))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(20,2)) END AS instances_used_pct
FROM keys k
LEFT JOIN usage u ON k.model_variant IS NOT DISTINCT FROM u.model_variant AND k.month_start_date = u.month_start_date
LEFT JOIN money m ON k.model_variant IS NOT DISTINCT FROM m.model_variant AND k.month_start_date = m.month_start_date
LEFT JOIN pods p ON k.model_variant IS NOT DISTINCT FROM p.model_variant AND k.month_start_date = p.month_start_date
LEFT JOIN fleet f ON k.model_variant IS NOT DISTINCT FROM f.model_variant AND k.month_start_date = f.month_start_date
