-- repeated_revenue_grain: reference statement in DuckDB SQL over the raw tables,
-- for the reporting date 2026-07-01.
SELECT account_id, product_sku, model_variant, inference_scope, region,
  billing_type, currency_code, revenue_date, count(*) AS rows,
  count(DISTINCT snapshot_date) AS snapshots,
  count(*) - count(DISTINCT (account_id, product_sku, model_variant, inference_scope, region,
     gross_rev_input_tokens, gross_rev_output_tokens, gross_rev_cache_read_tokens,
     gross_rev_cache_write_tokens, savings_plan, discount_amount, currency_code, billing_type,
     revenue_date, snapshot_date, source_file, loaded_at)) AS identical_rows
FROM revenue_account_daily
GROUP BY account_id, product_sku, model_variant, inference_scope, region, billing_type,
  currency_code, revenue_date
HAVING count(*) > 1
