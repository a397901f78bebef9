"""DuckDB reference SQL for the storage jobs whose stored result SQL can state exactly."""

from exceedance.plans.station_sql import _LATEST, _M, PLACED_CTE, STATS_CTE

# the late-delivery cutoff used by the merge job (deliveries received from this time on form the batch)
LATE_CUTOFF = "2024-07-01 00:00:00"

MERGE_LATE_OBSERVATIONS_SQL = "WITH " + PLACED_CTE + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station_id, ts
              ORDER BY received_at DESC NULLS LAST, """ + _LATEST + """, wd DESC NULLS LAST) AS rn,
         min(received_at) OVER (PARTITION BY station_id, ts) AS first_received
  FROM cleaned
)
SELECT station_id, ts, """ + _M + """, wd, received_at,
       (received_at >= TIMESTAMP '""" + LATE_CUTOFF + """' AND first_received < TIMESTAMP '""" + LATE_CUTOFF + """') AS updated
FROM ranked WHERE rn = 1"""

# the stored feature table read back: the purged labelled rows
WRITE_FEATURES_SQL = "WITH " + STATS_CTE + """
SELECT station_id, ts, partition, target, future_pm25 FROM labelled"""

# the prediction store read back: each distinct prediction row once
WRITE_PREDICTIONS_SQL = """
SELECT DISTINCT station, timestamp, y_true, score, y_pred, threshold, model, seed, train_size, original_index
FROM predictions"""
