-- availability_history_snapshot: reference statement in DuckDB SQL over the raw tables,
-- for the reporting date 2026-07-01.
WITH loads AS (SELECT snapshot_date, dense_rank() OVER (ORDER BY snapshot_date) AS n
           FROM (SELECT DISTINCT snapshot_date FROM config_model_region_availability)),
rows AS (SELECT * FROM (SELECT a.*, l.n, row_number() OVER (PARTITION BY model_variant, source_region, a.snapshot_date
           ORDER BY loaded_at DESC) AS rn FROM config_model_region_availability a
           JOIN loads l ON a.snapshot_date = l.snapshot_date) WHERE rn = 1),
marked AS (SELECT *, CASE WHEN lag(n) OVER w IS NULL OR lag(n) OVER w <> n - 1
                          OR is_active IS DISTINCT FROM lag(is_active) OVER w THEN 1 ELSE 0 END AS start
           FROM rows WINDOW w AS (PARTITION BY model_variant, source_region ORDER BY n)),
ver AS (SELECT *, sum(start) OVER (PARTITION BY model_variant, source_region ORDER BY n
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version FROM marked),
g AS (SELECT model_variant, source_region, version, min(n) AS from_n, max(n) AS to_n FROM ver GROUP BY ALL)
SELECT v.model_variant, v.source_region, v.deployed_at, v.is_active, v.snapshot_date, v.source_file,
  v.loaded_at,
  md5(concat_ws('|', coalesce(v.model_variant, '_null_'), coalesce(v.source_region, '_null_'),
      CAST(CAST(lf.snapshot_date AS TIMESTAMP) AS VARCHAR))) AS scd_id,
  CAST(lf.snapshot_date AS TIMESTAMP) AS updated_at,
  CAST(lf.snapshot_date AS TIMESTAMP) AS valid_from, CAST(lt.snapshot_date AS TIMESTAMP) AS valid_to
FROM g JOIN ver v ON v.model_variant = g.model_variant AND v.source_region = g.source_region
  AND v.version = g.version AND v.n = g.from_n
JOIN loads lf ON lf.n = g.from_n
LEFT JOIN loads lt ON lt.n = g.to_n + 1
