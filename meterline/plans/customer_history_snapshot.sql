-- customer_history_snapshot: reference statement in DuckDB SQL over the raw tables,
-- for the reporting date 2026-07-01.
WITH presented AS (
  SELECT * FROM (SELECT *, CAST(loaded_at AS DATE) AS day, row_number() OVER (PARTITION BY account_id,
      CAST(loaded_at AS DATE) ORDER BY loaded_at DESC, date_updated DESC, company_name ASC NULLS LAST) AS rn
    FROM customer_details) WHERE rn = 1),
v AS (SELECT *, max(date_updated) OVER (PARTITION BY account_id ORDER BY day
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max FROM presented)
SELECT account_id, company_id, company_name, segment, vertical, account_size, is_active, date_updated,
  md5(concat_ws('|', coalesce(account_id, '_null_'), CAST(date_updated AS VARCHAR))) AS scd_id,
  date_updated AS updated_at, date_updated AS valid_from,
  lead(date_updated) OVER (PARTITION BY account_id ORDER BY date_updated) AS valid_to
FROM v WHERE prev_max IS NULL OR date_updated > prev_max
