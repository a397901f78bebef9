"""DuckDB reference SQL for the sampling jobs whose result SQL can state exactly."""

from exceedance.plans.station_sql import CLEAN_CTE, STATS_CTE

STRATIFIED_FOLDS_SQL = "WITH " + STATS_CTE + """,
ranked AS (
  SELECT station_id, ts, target,
         row_number() OVER (PARTITION BY station_id, target ORDER BY ts) - 1 AS r,
         count(*) OVER (PARTITION BY station_id, target) AS n
  FROM labelled WHERE partition = 'train'
)
SELECT station_id, ts, target,
  CASE WHEN r < (n % 3) * (n // 3 + 1) THEN r // (n // 3 + 1)
       ELSE (n % 3) + (r - (n % 3) * (n // 3 + 1)) // greatest(n // 3, 1) END::INTEGER AS fold
FROM ranked"""

ATTACH_SAMPLE_SQL = "WITH " + CLEAN_CTE + """
SELECT e.sample_id, e.config_id, e.partition, e.target, s.station_id, e.ts, c.pm25, c.temp
FROM encoded_samples e
JOIN stations s ON e.study = s.station
JOIN clean c ON c.station_id = s.station_id AND c.ts = e.ts"""
