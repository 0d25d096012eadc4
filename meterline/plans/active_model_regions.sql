-- active_model_regions: reference statement in DuckDB SQL over the raw tables,
-- for the reporting date 2026-07-01.
WITH a AS (SELECT *, max(snapshot_date) OVER (PARTITION BY model_variant) AS latest
           FROM config_model_region_availability),
l AS (SELECT a.*, rm.govcloud, rm.source_region IS NOT NULL AS mapped
      FROM a LEFT JOIN region_mapping rm ON a.source_region = rm.source_region
      WHERE a.snapshot_date = a.latest)
SELECT model_variant, snapshot_date,
  count(DISTINCT source_region) FILTER (WHERE is_active) AS active_regions,
  count(DISTINCT source_region) FILTER (WHERE NOT coalesce(is_active, false)) AS inactive_regions,
  count(DISTINCT source_region) FILTER (WHERE is_active AND govcloud) AS govcloud_active_regions,
  count(DISTINCT source_region) FILTER (WHERE NOT mapped) AS unmapped_regions
FROM l GROUP BY model_variant, snapshot_date
