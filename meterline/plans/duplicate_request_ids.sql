-- duplicate_request_ids: reference statement in DuckDB SQL over the raw tables,
-- for the reporting date 2026-07-01.
SELECT 'proprietary' AS source_log, request_id, count(*) AS occurrences,
  count(DISTINCT loaded_at) AS distinct_loads
FROM inference_user_token_usage_proprietary WHERE request_id IS NOT NULL
GROUP BY request_id HAVING count(*) > 1
UNION ALL
SELECT 'open_source', request_id, count(*), count(DISTINCT loaded_at)
FROM inference_user_token_usage_open_source WHERE request_id IS NOT NULL
GROUP BY request_id HAVING count(*) > 1
