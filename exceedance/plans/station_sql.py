"""Reference SQL (DuckDB dialect) for the station pipeline jobs.

Each constant states, over views named like the tables, what the job of the same
name returns. The tests run them on DuckDB and compare with the Spark jobs.
"""

MEASURES = ["pm25", "pm10", "so2", "no2", "co", "o3", "temp", "pres", "dewp", "rain", "wspm"]
_M = ", ".join(MEASURES)
_CLEANED = ", ".join(f"CASE WHEN isnan({m}) THEN NULL ELSE {m} END AS {m}" for m in MEASURES)
_FIRST = ", ".join(f"{m} ASC NULLS FIRST" for m in MEASURES)
_LATEST = ", ".join(f"{m} DESC NULLS LAST" for m in MEASURES)

PLACED_CTE = """
placed AS (
  SELECT o.*, s.station_id,
         TRY_CAST(printf('%04d-%02d-%02d %02d:00:00', o.year, o.month, o.day, o.hour) AS TIMESTAMP) AS ts
  FROM observations o LEFT JOIN stations s ON lower(trim(o.station)) = lower(trim(s.station))
),
placed_reason AS (
  SELECT *, CASE WHEN ts IS NULL THEN 'bad_date' WHEN station_id IS NULL THEN 'unknown_station' END AS reason
  FROM placed
),
cleaned AS (
  SELECT station_id, ts, """ + _CLEANED + """, upper(trim(wd)) AS wd, received_at
  FROM placed_reason WHERE reason IS NULL
)"""

CLEAN_CTE = PLACED_CTE + """,
clean AS (
  SELECT station_id, ts, """ + _M + """, wd, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id, ts
        ORDER BY received_at ASC NULLS FIRST, """ + _FIRST + """, wd ASC NULLS FIRST) AS rn
    FROM cleaned) WHERE rn = 1
)"""

GRID_CTE = CLEAN_CTE + """,
hours AS (
  SELECT station_id, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts
  FROM clean GROUP BY station_id
),
grid AS (
  SELECT h.station_id, h.ts, c.pm25, c.temp, c.station_id IS NOT NULL AS present
  FROM hours h LEFT JOIN clean c ON h.station_id = c.station_id AND h.ts = c.ts
),
filled AS (
  SELECT station_id, ts, present,
    last_value(pm25 IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY ts ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS pm25_filled,
    last_value(temp IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY ts ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS temp_filled
  FROM grid
)"""


def _stat(col: str, name: str) -> str:
    w = "OVER (PARTITION BY station_id ORDER BY ts ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)"
    gate = f"count({col}) {w} >= 12"
    return ",\n    ".join(
        [
            f"CASE WHEN {gate} THEN min({col}) {w} END AS {name}_min",
            f"CASE WHEN {gate} THEN max({col}) {w} END AS {name}_max",
            f"CASE WHEN {gate} THEN quantile_cont({col}, 0.5) {w} END AS {name}_median",
            f"CASE WHEN {gate} THEN var_samp({col}) {w} END AS {name}_variance",
        ]
    )


STATS_CTE = GRID_CTE + """,
stats AS (
  SELECT station_id, ts, ts AS feature_ts, ts + INTERVAL 24 HOUR AS target_ts,
    lead(pm25_filled, 24) OVER (PARTITION BY station_id ORDER BY ts) AS future_pm25,
    """ + _stat("pm25_filled", "pm25") + """,
    """ + _stat("temp_filled", "temperature") + """
  FROM filled
),
usable AS (
  SELECT * FROM stats WHERE future_pm25 IS NOT NULL
    AND pm25_min IS NOT NULL AND pm25_max IS NOT NULL AND pm25_median IS NOT NULL AND pm25_variance IS NOT NULL
    AND temperature_min IS NOT NULL AND temperature_max IS NOT NULL AND temperature_median IS NOT NULL
    AND temperature_variance IS NOT NULL
),
split AS (
  SELECT *, CASE WHEN position <= floor(n * 0.6::DOUBLE) THEN 'train'
                 WHEN position <= floor(n * 0.6::DOUBLE) + floor(n * 0.2::DOUBLE) THEN 'validation'
                 ELSE 'test' END AS partition
  FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY ts) AS position,
               count(*) OVER (PARTITION BY station_id) AS n FROM usable)
),
bounds AS (
  SELECT station_id, min(ts) FILTER (WHERE partition = 'validation') AS first_val,
         min(ts) FILTER (WHERE partition = 'test') AS first_test
  FROM split GROUP BY station_id
),
flagged AS (
  SELECT s.*, CASE WHEN s.partition = 'train' THEN b.first_val
                   WHEN s.partition = 'validation' THEN b.first_test END AS next_start
  FROM split s JOIN bounds b USING (station_id)
),
kept AS (
  SELECT * FROM flagged WHERE next_start IS NULL OR target_ts < next_start
),
thresholds AS (
  SELECT station_id, quantile_cont(future_pm25, 0.9) AS threshold
  FROM kept WHERE partition = 'train' GROUP BY station_id
),
labelled AS (
  SELECT k.*, t.threshold, CAST(k.future_pm25 >= t.threshold AS INTEGER) AS target
  FROM kept k JOIN thresholds t USING (station_id)
)"""

INGEST_OBSERVATIONS_SQL = "WITH " + CLEAN_CTE + "\nSELECT * FROM clean"

QUARANTINE_REPORT_SQL = "WITH " + PLACED_CTE + """
SELECT source_file, reason, count(*) AS rows, min(received_at) AS first_received, max(received_at) AS last_received
FROM placed_reason WHERE reason IS NOT NULL GROUP BY source_file, reason"""

HOURLY_GRID_SQL = "WITH " + GRID_CTE + "\nSELECT station_id, ts, pm25, temp, present FROM grid"

FORWARD_FILL_SQL = "WITH " + GRID_CTE + "\nSELECT station_id, ts, pm25_filled, temp_filled FROM filled"

LAG_FEATURES_SQL = "WITH " + GRID_CTE + "\nSELECT station_id, ts, " + ", ".join(
    f"lag({c}_filled, {k}) OVER (PARTITION BY station_id ORDER BY ts) AS {c}_lag_{k}"
    for c in ("pm25", "temp")
    for k in (1, 6, 12, 24)
) + "\nFROM filled"

ROLLING_MEAN_STD_SQL = "WITH " + GRID_CTE + "\nSELECT station_id, ts, " + ", ".join(
    f"avg({c}_filled) OVER (PARTITION BY station_id ORDER BY ts ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW) AS {c}_mean_{n}, "
    f"stddev_samp({c}_filled) OVER (PARTITION BY station_id ORDER BY ts ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW) AS {c}_std_{n}"
    for c in ("pm25", "temp")
    for n in (6, 24)
) + "\nFROM filled"

ROLLING_STATS_SQL = "WITH " + STATS_CTE + """
SELECT station_id, ts, pm25_min, pm25_max, pm25_median, pm25_variance,
       temperature_min, temperature_max, temperature_median, temperature_variance FROM stats"""

CALENDAR_FEATURES_SQL = "WITH " + CLEAN_CTE + """
SELECT station_id, ts,
  sin(2 * pi() * hour(ts) / 24.0) AS hour_sin, cos(2 * pi() * hour(ts) / 24.0) AS hour_cos,
  sin(2 * pi() * month(ts) / 12.0) AS month_sin, cos(2 * pi() * month(ts) / 12.0) AS month_cos
FROM clean"""

FUTURE_TARGET_SQL = "WITH " + STATS_CTE + "\nSELECT station_id, ts, feature_ts, target_ts, future_pm25 FROM stats"

TEMPORAL_SPLIT_SQL = "WITH " + STATS_CTE + "\nSELECT station_id, ts, position, partition FROM split"

SPLIT_AUDIT_SQL = "WITH " + STATS_CTE + """
SELECT station_id, partition, count(*) AS rows_before,
  count(*) FILTER (WHERE next_start IS NULL OR target_ts < next_start) AS rows_after,
  count(*) - count(*) FILTER (WHERE next_start IS NULL OR target_ts < next_start) AS removed,
  min(ts) FILTER (WHERE next_start IS NULL OR target_ts < next_start) AS first_ts,
  max(ts) FILTER (WHERE next_start IS NULL OR target_ts < next_start) AS last_ts,
  max(target_ts) FILTER (WHERE next_start IS NULL OR target_ts < next_start) AS max_target_ts,
  false AS leak,
  count(*) FILTER (WHERE next_start IS NULL OR target_ts < next_start) = 0 AS empty
FROM flagged GROUP BY station_id, partition"""

PERCENTILE_LABEL_SQL = "WITH " + STATS_CTE + "\nSELECT station_id, ts, partition, future_pm25, threshold, target FROM labelled"

PARTITION_PROFILE_SQL = "WITH " + STATS_CTE + """
SELECT station_id, partition, count(*) AS rows, min(ts) AS first_ts, max(ts) AS last_ts,
  count(*) FILTER (WHERE target = 1) AS positives,
  (count(*) FILTER (WHERE target = 1))::DOUBLE / count(*) AS rate, any_value(threshold) AS threshold
FROM labelled GROUP BY station_id, partition"""

PREPARE_PURGED_DATASET_SQL = "WITH " + STATS_CTE + """
SELECT station_id, ts, feature_ts, target_ts, pm25_min, pm25_max, pm25_median, pm25_variance,
  temperature_min, temperature_max, temperature_median, temperature_variance,
  future_pm25, partition, threshold, target FROM labelled"""

MISSING_REPORT_SQL = "WITH " + CLEAN_CTE + """,
hours AS (
  SELECT station_id, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts FROM clean GROUP BY station_id
),
g AS (
  SELECT h.station_id, h.ts, """ + ", ".join(f"c.{m}" for m in MEASURES) + """
  FROM hours h LEFT JOIN clean c ON h.station_id = c.station_id AND h.ts = c.ts
),
u AS (UNPIVOT (SELECT station_id, ts, """ + ", ".join(f"CASE WHEN {m} IS NULL THEN 1 ELSE 0 END AS {m}" for m in MEASURES) + """ FROM g)
      ON """ + _M + """ INTO NAME "column" VALUE is_missing)
SELECT station_id, "column", sum(is_missing)::BIGINT AS nulls, count(*) AS total, sum(is_missing)::DOUBLE / count(*) AS rate
FROM u GROUP BY station_id, "column" """

_BAND = """(SELECT b.{f} FROM aqi_bands b
   WHERE {v} IS NOT NULL AND (b.lower_exclusive IS NULL OR {v} > b.lower_exclusive)
     AND (b.upper_inclusive IS NULL OR {v} <= b.upper_inclusive) ORDER BY b.band_id LIMIT 1)"""

ASSIGN_BAND_SQL = "WITH " + CLEAN_CTE + """
SELECT station_id, ts, pm25, """ + _BAND.format(f="band_id", v="clean.pm25") + """ AS band_id,
  """ + _BAND.format(f="band", v="clean.pm25") + """ AS band
FROM clean"""

BAND_DISTRIBUTION_SQL = "WITH " + CLEAN_CTE + """,
banded AS (
  SELECT station_id, """ + _BAND.format(f="band_id", v="clean.pm25") + """ AS band_id,
    """ + _BAND.format(f="band", v="clean.pm25") + """ AS band FROM clean
),
counts AS (
  SELECT s.city_id, band_id, band, count(*) AS rows FROM banded JOIN stations s USING (station_id)
  WHERE band IS NOT NULL GROUP BY s.city_id, band_id, band
)
SELECT city_id, band_id, band, rows, rows::DOUBLE / sum(rows) OVER (PARTITION BY city_id) AS share FROM counts"""

BAND_TARGETS_SQL = "WITH " + STATS_CTE + """,
fb AS (SELECT *, """ + _BAND.format(f="band", v="labelled.future_pm25") + """ AS future_band FROM labelled),
long AS (
  SELECT station_id, ts, partition, 'extreme' AS task, future_band, target AS label FROM fb
  UNION ALL
  SELECT station_id, ts, partition, 'bad', future_band,
         CASE WHEN future_band IS NULL THEN NULL WHEN future_band IN ('Good', 'Moderate') THEN 0 ELSE 1 END FROM fb
  UNION ALL
  SELECT station_id, ts, partition, 'good_vs_moderate', future_band,
         CASE WHEN future_band = 'Good' THEN 0 WHEN future_band = 'Moderate' THEN 1 END FROM fb
),
ok AS (
  SELECT station_id, task FROM long WHERE label IS NOT NULL GROUP BY station_id, task
  HAVING count(DISTINCT label) FILTER (WHERE partition = 'train') = 2
     AND count(DISTINCT label) FILTER (WHERE partition = 'test') = 2
)
SELECT l.station_id, l.ts, l.partition, l.task, l.future_band, l.label
FROM long l JOIN ok USING (station_id, task) WHERE l.label IS NOT NULL"""

STATION_EXCEEDANCE_RATE_SQL = "WITH " + STATS_CTE + """
SELECT c.station_id, s.city_id, CAST(year(c.ts) AS INTEGER) AS year, count(*) AS hours,
  count(*) FILTER (WHERE c.pm25 >= t.threshold) AS over,
  (count(*) FILTER (WHERE c.pm25 >= t.threshold))::DOUBLE / count(*) AS rate
FROM clean c JOIN thresholds t USING (station_id) LEFT JOIN stations s ON s.station_id = c.station_id
WHERE c.pm25 IS NOT NULL GROUP BY c.station_id, s.city_id, year(c.ts)"""

ENRICH_ALERTS_SQL = "WITH " + CLEAN_CTE + """,
p AS (SELECT DISTINCT * FROM predictions WHERE y_pred = 1)
SELECT p.station, p.timestamp, p.model, p.seed, p.train_size, p.score, p.threshold,
  s.station_id, ci.city, ci.country,
  """ + _BAND.format(f="band", v="c.pm25") + """ AS band
FROM p LEFT JOIN stations s ON lower(trim(p.station)) = lower(trim(s.station))
LEFT JOIN cities ci ON ci.city_id = s.city_id
LEFT JOIN clean c ON c.station_id = s.station_id AND c.ts = p.timestamp"""

IMPUTE_MEDIAN_SQL = "WITH " + STATS_CTE + """,
lags AS (
  SELECT station_id, ts, """ + ", ".join(
    f"lag({c}_filled, {k}) OVER (PARTITION BY station_id ORDER BY ts) AS {c}_lag_{k}"
    for c in ("pm25", "temp")
    for k in (1, 6, 12, 24)
) + """ FROM filled
),
rows AS (SELECT l.station_id, l.ts, l.partition, g.* EXCLUDE (station_id, ts) FROM labelled l JOIN lags g USING (station_id, ts)),
med AS (
  SELECT station_id, """ + ", ".join(
    f"quantile_cont({c}_lag_{k}, 0.5) AS m_{c}_{k}" for c in ("pm25", "temp") for k in (1, 6, 12, 24)
) + """ FROM rows WHERE partition = 'train' GROUP BY station_id
)
SELECT r.station_id, r.ts, r.partition, """ + ", ".join(
    f"coalesce(r.{c}_lag_{k}, m.m_{c}_{k}) AS {c}_lag_{k}" for c in ("pm25", "temp") for k in (1, 6, 12, 24)
) + """
FROM rows r LEFT JOIN med m USING (station_id)"""

APPROX_PERCENTILE_LABEL_SQL = None
