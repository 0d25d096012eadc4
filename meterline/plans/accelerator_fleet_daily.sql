-- accelerator_fleet_daily: reference statement in DuckDB SQL over the raw tables,
-- for the reporting date 2026-07-01.
WITH s AS (SELECT odcr AS capacity_reservation_id,
  instance_type AS accelerator_instance_type, platform AS cloud_platform,
  region AS accelerator_region, total_instance AS total_instances,
  idle_instance AS idle_instances, warmpool_instance AS warmpool_instances,
  used_instance AS used_instances, warmpool_instance + used_instance AS allocated_instances,
  total_instance - idle_instance - warmpool_instance - used_instance AS unaccounted_instances,
  CAST(CASE WHEN (total_instance) = 0 THEN NULL ELSE CAST((CASE WHEN ((used_instance) < 0) <> ((total_instance) < 0) THEN -1 ELSE 1 END) * ((2 * abs(CAST((used_instance) * 100 AS HUGEINT)) * 100 + abs(CAST((total_instance) * 1 AS HUGEINT))) // (2 * abs(CAST((total_instance) * 1 AS HUGEINT)))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(20,2)) END AS DECIMAL(28,2)) AS used_pct,
  CAST(CASE WHEN (total_instance) = 0 THEN NULL ELSE CAST((CASE WHEN ((warmpool_instance + used_instance) < 0) <> ((total_instance) < 0) THEN -1 ELSE 1 END) * ((2 * abs(CAST((warmpool_instance + used_instance) * 100 AS HUGEINT)) * 100 + abs(CAST((total_instance) * 1 AS HUGEINT))) // (2 * abs(CAST((total_instance) * 1 AS HUGEINT)))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(20,2)) END AS DECIMAL(28,2)) AS allocated_pct,
  service_account_id, consumer_account_id, consumer_account_name, event_timestamp,
  date_trunc('day', event_timestamp) AS event_date, loaded_at
FROM resource_accelerator_inventory
WHERE event_timestamp >= TIMESTAMP '2023-10-06 00:00:00')
SELECT accelerator_region, accelerator_instance_type, CAST(event_timestamp AS DATE) AS day,
  count(DISTINCT capacity_reservation_id) AS reservations, count(*) AS readings,
  CAST(CASE WHEN (sum(total_instances)) = 0 THEN NULL ELSE CAST((CASE WHEN ((sum(used_instances)) < 0) <> ((sum(total_instances)) < 0) THEN -1 ELSE 1 END) * ((2 * abs(CAST((sum(used_instances)) * 100 AS HUGEINT)) * 100 + abs(CAST((sum(total_instances)) * 1 AS HUGEINT))) // (2 * abs(CAST((sum(total_instances)) * 1 AS HUGEINT)))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(20,2)) END AS DECIMAL(28,2)) AS used_share_pct,
  CAST(CASE WHEN (sum(total_instances)) = 0 THEN NULL ELSE CAST((CASE WHEN ((sum(allocated_instances)) < 0) <> ((sum(total_instances)) < 0) THEN -1 ELSE 1 END) * ((2 * abs(CAST((sum(allocated_instances)) * 100 AS HUGEINT)) * 100 + abs(CAST((sum(total_instances)) * 1 AS HUGEINT))) // (2 * abs(CAST((sum(total_instances)) * 1 AS HUGEINT)))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(20,2)) END AS DECIMAL(28,2)) AS allocated_share_pct,
  count(*) FILTER (WHERE unaccounted_instances < 0) AS inconsistent_readings,
  count(*) FILTER (WHERE total_instances = 0) AS empty_readings
FROM s GROUP BY ALL
