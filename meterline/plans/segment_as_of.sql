-- segment_as_of: reference statement in DuckDB SQL over the raw tables,
-- for the reporting date 2026-07-01.
WITH f AS (SELECT r.account_id, cu.company_name, cu.segment, cu.vertical, cu.account_size,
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
LEFT JOIN region_mapping rm ON r.source_region = rm.source_region), h AS (WITH presented AS (
  SELECT * FROM (SELECT *, CAST(loaded_at AS DATE) AS day, row_number() OVER (PARTITION BY account_id,
      CAST(loaded_at AS DATE) ORDER BY loaded_at DESC, date_updated DESC, company_name ASC NULLS LAST) AS rn
    FROM customer_details) WHERE rn = 1),
v AS (SELECT *, max(date_updated) OVER (PARTITION BY account_id ORDER BY day
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max FROM presented)
SELECT account_id, company_id, company_name, segment, vertical, account_size, is_active, date_updated,
  md5(concat_ws('|', coalesce(account_id, '_null_'), CAST(date_updated AS VARCHAR))) AS scd_id,
  date_updated AS updated_at, date_updated AS valid_from,
  lead(date_updated) OVER (PARTITION BY account_id ORDER BY date_updated) AS valid_to
FROM v WHERE prev_max IS NULL OR date_updated > prev_max)
SELECT f.account_id, f.model_variant, f.source_region, f.revenue_date, f.net_revenue, f.segment,
  h.segment AS segment_at_revenue
FROM f LEFT JOIN h ON f.account_id = h.account_id
  AND h.valid_from <= CAST(f.revenue_date AS TIMESTAMP)
  AND (h.valid_to IS NULL OR CAST(f.revenue_date AS TIMESTAMP) < h.valid_to)
