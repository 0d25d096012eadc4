-- customer_statement_monthly: reference statement in DuckDB SQL over the raw tables,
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
    AND source_region IS NOT NULL AND inference_region IS NOT NULL AND loaded_at IS NOT NULL)
SELECT account_id, month_start_date, 'charge' AS line_type, model_variant, product_sku, billing_type, currency_code,
  sum(gross) AS gross_amount, sum(savings_plan) AS savings_amount, sum(discount_amount) AS discount_amount, sum(net) AS net_amount,
  NULL AS total_requests, NULL AS total_tokens
FROM revenue GROUP BY account_id, month_start_date, model_variant, product_sku, billing_type, currency_code
UNION ALL BY NAME
SELECT account_id, month_start_date, 'total' AS line_type, currency_code, sum(gross) AS gross_amount,
  sum(savings_plan) AS savings_amount, sum(discount_amount) AS discount_amount, sum(net) AS net_amount
FROM revenue GROUP BY account_id, month_start_date, currency_code
UNION ALL BY NAME
SELECT account_id, month_start_date, 'usage' AS line_type, model_variant, count(*) AS total_requests,
  CAST(sum(tokens) AS BIGINT) AS total_tokens
FROM requests GROUP BY account_id, month_start_date, model_variant
