-- model_revenue_ytd: reference statement in DuckDB SQL over the raw tables,
-- for the reporting date 2026-07-01.
WITH fact AS (SELECT r.account_id, cu.company_name, cu.segment, cu.vertical, cu.account_size,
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
  SELECT model_variant, model_family, model_publisher, source_region, territory, govcloud, min(revenue_date) AS ytd_start_date, max(revenue_date) AS ytd_end_date,
    CAST(sum(total_gross_revenue) AS DECIMAL(30,4)) AS ytd_gross_revenue,
    CAST(sum(net_revenue) AS DECIMAL(32,4)) AS ytd_net_revenue,
    count(DISTINCT revenue_date) AS active_days,
    CAST(CASE WHEN (count(net_revenue)) = 0 THEN NULL ELSE CAST((CASE WHEN ((sum(net_revenue)) < 0) <> ((count(net_revenue)) < 0) THEN -1 ELSE 1 END) * ((2 * abs(CAST((sum(net_revenue)) * 10000 AS HUGEINT)) * 100 + abs(CAST((count(net_revenue)) * 10000 AS HUGEINT))) // (2 * abs(CAST((count(net_revenue)) * 10000 AS HUGEINT)))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(20,2)) END AS DECIMAL(28,2)) AS avg_daily_net_revenue,
    max(net_revenue) AS max_daily_net_revenue, min(net_revenue) AS min_daily_net_revenue,
    count(DISTINCT date_trunc('month', revenue_date)) AS active_months, count(DISTINCT account_id) AS unique_customers_ytd
  FROM fact
  WHERE revenue_date >= DATE '2026-01-01' AND revenue_date < DATE '2027-01-01'
  GROUP BY ALL)
SELECT model_variant, model_family, model_publisher, source_region, territory, govcloud, ytd_start_date, ytd_end_date, CAST(year(ytd_end_date) AS INTEGER) AS year,
  ytd_gross_revenue, ytd_net_revenue, active_days, avg_daily_net_revenue,
  max_daily_net_revenue, min_daily_net_revenue, active_months,
  CAST(CASE WHEN (active_months) = 0 THEN NULL ELSE CAST((CASE WHEN ((ytd_net_revenue) < 0) <> ((active_months) < 0) THEN -1 ELSE 1 END) * ((2 * abs(CAST((ytd_net_revenue) * 10000 AS HUGEINT)) * 100 + abs(CAST((active_months) * 10000 AS HUGEINT))) // (2 * abs(CAST((active_months) * 10000 AS HUGEINT)))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(20,2)) END AS DECIMAL(28,2)) AS avg_monthly_net_revenue, unique_customers_ytd, CASE WHEN unique_customers_ytd > 0 THEN CAST(CASE WHEN (unique_customers_ytd) = 0 THEN NULL ELSE CAST((CASE WHEN ((ytd_net_revenue) < 0) <> ((unique_customers_ytd) < 0) THEN -1 ELSE 1 END) * ((2 * abs(CAST((ytd_net_revenue) * 10000 AS HUGEINT)) * 100 + abs(CAST((unique_customers_ytd) * 10000 AS HUGEINT))) // (2 * abs(CAST((unique_customers_ytd) * 10000 AS HUGEINT)))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(20,2)) END AS DECIMAL(28,2)) END AS revenue_per_customer,
  CAST(rank() OVER (PARTITION BY model_family ORDER BY ytd_net_revenue DESC NULLS FIRST) AS BIGINT) AS rank_in_family, CAST(rank() OVER (PARTITION BY source_region ORDER BY ytd_net_revenue DESC NULLS FIRST) AS BIGINT) AS rank_in_region,
  CAST(rank() OVER (ORDER BY ytd_net_revenue DESC NULLS FIRST) AS BIGINT) AS rank_overall,
  CAST(CASE WHEN (sum(ytd_net_revenue) OVER ()) = 0 THEN NULL ELSE CAST((CASE WHEN ((sum(ytd_net_revenue) OVER (ORDER BY ytd_net_revenue DESC NULLS FIRST, model_variant ASC NULLS LAST, source_region ASC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) < 0) <> ((sum(ytd_net_revenue) OVER ()) < 0) THEN -1 ELSE 1 END) * ((2 * abs(CAST((sum(ytd_net_revenue) OVER (ORDER BY ytd_net_revenue DESC NULLS FIRST, model_variant ASC NULLS LAST, source_region ASC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) * 1000000 AS HUGEINT)) * 100 + abs(CAST((sum(ytd_net_revenue) OVER ()) * 10000 AS HUGEINT))) // (2 * abs(CAST((sum(ytd_net_revenue) OVER ()) * 10000 AS HUGEINT)))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(20,2)) END AS DECIMAL(28,2)) AS cumulative_revenue_pct
FROM g
