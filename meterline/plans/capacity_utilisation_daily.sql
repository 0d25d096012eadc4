-- capacity_utilisation_daily: reference statement in DuckDB SQL over the raw tables,
-- for the reporting date 2026-07-01.
WITH s AS (SELECT pod_id, pod_name, instance_id,
  instance_role AS pod_instance_role, model_variant, pod_max_concurrency, actual_concurrency,
  util_ratio AS utilisation_ratio, CAST(round(util_ratio * 100, 2) AS DECIMAL(28,2)) AS utilisation_pct,
  CASE WHEN util_ratio >= 0.90 THEN 'critical' WHEN util_ratio >= 0.75 THEN 'high'
       WHEN util_ratio >= 0.50 THEN 'medium' ELSE 'low' END AS utilisation_band,
  region, status AS pod_status, event_timestamp,
  date_trunc('day', event_timestamp) AS event_date, loaded_at
FROM resource_model_utilization
WHERE event_timestamp >= TIMESTAMP '2023-10-06 00:00:00')
SELECT model_variant, region, CAST(event_timestamp AS DATE) AS day, count(*) AS readings,
  count(DISTINCT pod_id) AS pods,
  CAST(CASE WHEN (count(utilisation_ratio)) = 0 THEN NULL ELSE CAST((CASE WHEN ((sum(utilisation_ratio)) < 0) <> ((count(utilisation_ratio)) < 0) THEN -1 ELSE 1 END) * ((2 * abs(CAST((sum(utilisation_ratio)) * 1000000 AS HUGEINT)) * 100 + abs(CAST((count(utilisation_ratio)) * 10000 AS HUGEINT))) // (2 * abs(CAST((count(utilisation_ratio)) * 10000 AS HUGEINT)))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(20,2)) END AS DECIMAL(28,2)) AS avg_utilisation_pct,
  max(utilisation_ratio) AS max_utilisation_ratio,
  count(*) FILTER (WHERE utilisation_band = 'critical') AS critical_readings,
  count(*) FILTER (WHERE utilisation_band = 'low') AS low_readings
FROM s GROUP BY ALL
