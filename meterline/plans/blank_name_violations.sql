-- blank_name_violations: reference statement in DuckDB SQL over the raw tables,
-- for the reporting date 2026-07-01.
SELECT account_id, company_name, account_name, loaded_at,
  CASE WHEN company_name IS NULL OR account_name IS NULL THEN 'null' ELSE 'empty' END AS issue
FROM (SELECT account_id, company_id, company_name, account_name,
  CASE WHEN account_size IS NULL OR trim(account_size, ' ') = '' THEN 'Unknown' ELSE account_size END AS account_size, CASE WHEN segment IS NULL OR trim(segment, ' ') = '' THEN 'Unknown' ELSE segment END AS segment,
  CASE WHEN vertical IS NULL OR trim(vertical, ' ') = '' THEN 'Unknown' ELSE vertical END AS vertical, account_owner, account_email AS email, city, country,
  is_active, cs_score, is_fraud, date_created, date_updated, data_source, loaded_at
FROM customer_details)
WHERE company_name IS NULL OR account_name IS NULL
   OR trim(company_name, ' ') = '' OR trim(account_name, ' ') = ''
