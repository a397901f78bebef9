"""Hourly grid and causal window features per station.

All features count grid rows, and the grid has one row per hour, so a row offset
equals an hour. Every window shares one specification (partition by station,
order by hour), so Spark sorts each station once for all of them. A station's grid
is bounded by the calendar span of the data (one row per hour), so a station that
delivers many more rows than others does not make its window task grow.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from exceedance.session import ship_package

SERIES_KEY = "station_id"
TS = "ts"


def _w(key: str = SERIES_KEY, ts: str = TS) -> Window:
    return Window.partitionBy(key).orderBy(ts)


def hourly_grid(clean: DataFrame, measures: list[str] = ("pm25", "temp")) -> DataFrame:
    """Every whole hour from each station's first to last clean row, with measures.

    ``present`` tells whether a clean row exists for the hour. Each clean row is followed by
    the hours missing up to the next one, so the rows are read once and stay with their
    station for the windows that come after.
    """
    measures = list(measures)
    hour = F.expr("INTERVAL 1 HOUR")
    # Deliveries are small next to the work on each hour of the grid, so stations are dealt to all partitions, not to a few by size.
    clean = clean.repartition(int(clean.sparkSession.conf.get("spark.sql.shuffle.partitions")), SERIES_KEY)
    last = F.greatest(F.col(TS), F.lead(TS).over(_w()) - hour)  # greatest() skips the null after a station's last row
    rows = clean.select(SERIES_KEY, F.col(TS).alias("_from"), *measures, last.alias("_to"))
    hours = rows.select("*", F.explode(F.sequence("_from", "_to", hour)).alias(TS))
    present = F.col(TS) == F.col("_from")
    return hours.select(SERIES_KEY, TS, *[F.when(present, F.col(m)).alias(m) for m in measures], present.alias("present"))


def ffill_expr(col: str, limit: int = 3, key: str = SERIES_KEY, ts: str = TS) -> Column:
    """``col`` if present, else the latest non-null among the ``limit`` previous rows."""
    return F.last(col, ignorenulls=True).over(_w(key, ts).rowsBetween(-limit, 0))


def forward_fill(grid: DataFrame, columns=("pm25", "temp"), limit: int = 3, suffix: str = "_filled") -> DataFrame:
    """Causal fill of short gaps; only the first ``limit`` hours of a gap are filled."""
    return grid.select(
        SERIES_KEY, TS, *[ffill_expr(c, limit).alias(f"{c}{suffix}") for c in columns]
    )


def lag_exprs(col: str, lags=(1, 6, 12, 24), name: str | None = None) -> list[Column]:
    name = name or col
    return [F.lag(col, k).over(_w()).alias(f"{name}_lag_{k}") for k in lags]


def rolling_mean_std_exprs(col: str, windows=(6, 24), name: str | None = None) -> list[Column]:
    name = name or col
    out = []
    for n in windows:
        frame = _w().rowsBetween(1 - n, 0)
        out.append(F.avg(col).over(frame).alias(f"{name}_mean_{n}"))
        out.append(F.stddev_samp(col).over(frame).alias(f"{name}_std_{n}"))
    return out


def _trailing_statistics(x: np.ndarray, known: np.ndarray, window: int, min_periods: int, chunk: int = 16_384) -> dict[str, pa.ChunkedArray]:
    """Of one series in time order, min, max, median and sample variance of each value and those before it.

    ``known`` tells which values are there. Frames are laid out for ``chunk`` rows at a time.
    """
    ahead = window - 1
    x = np.concatenate([np.full(ahead, np.nan), np.where(known, x, np.nan)])
    known = np.concatenate([np.zeros(ahead, bool), known])
    found = {"min": [], "max": [], "median": [], "variance": []}
    for start in range(0, len(x) - ahead, chunk):
        values, there = x[start : start + chunk + ahead], known[start : start + chunk + ahead]
        frames = np.sort(sliding_window_view(values, window), axis=1)  # missing values go last
        rows = len(frames)
        n, mean, squares = np.zeros(rows), np.zeros(rows), np.zeros(rows)
        with np.errstate(invalid="ignore"):  # infinite values have no variance
            for i in range(window):
                n += there[i : i + rows]
                delta = np.where(there[i : i + rows], values[i : i + rows] - mean, 0.0)
                step = delta / np.maximum(n, 1.0)
                mean += step
                squares += delta * (delta - step)
        at = lambda i: np.take_along_axis(frames, np.maximum(i, 0).astype(np.int64)[:, None], axis=1)[:, 0]
        low, high = at((n - 1) // 2), at(n // 2)
        few = n < min_periods
        found["min"].append(pa.array(frames[:, 0], mask=few))
        found["max"].append(pa.array(at(n - 1), mask=few))
        found["median"].append(pa.array(np.where(low == high, low, 0.5 * low + 0.5 * high), mask=few))
        found["variance"].append(pa.array(squares / np.maximum(n - 1, 1.0), mask=few | (n < 2)))
    return {s: pa.chunked_array(parts) for s, parts in found.items()}


def with_rolling_stats(rows: DataFrame, names: dict[str, str], window: int = 24, min_periods: int = 12) -> DataFrame:
    """``rows`` with trailing min, max, median and sample variance of each column, null below ``min_periods`` values.

    ``names`` gives the prefix of each column's statistics. Spark hands over one station's series at a time, and its
    frames are summed and sorted as arrays: a window function would build every frame again, value by value.
    """
    ship_package(rows.sparkSession)

    def roll(series: pa.Table) -> pa.Table:
        series = series.sort_by(TS)
        for column, name in names.items():
            known = series[column].is_valid().to_numpy()
            for statistic, found in _trailing_statistics(series[column].to_numpy(), known, window, min_periods).items():
                series = series.append_column(f"{name}_{statistic}", found)
        return series

    added = [T.StructField(f"{name}_{s}", T.DoubleType()) for name in names.values() for s in ("min", "max", "median", "variance")]
    return rows.groupBy(SERIES_KEY).applyInArrow(roll, T.StructType([*rows.schema.fields, *added]))


ROLLING_STATS = [
    "pm25_min",
    "pm25_max",
    "pm25_median",
    "pm25_variance",
    "temperature_min",
    "temperature_max",
    "temperature_median",
    "temperature_variance",
]


def future_exprs(col: str, horizon: int = 24, name: str = "future_pm25") -> list[Column]:
    return [
        F.col(TS).alias("feature_ts"),
        (F.col(TS) + F.make_dt_interval(F.lit(0), F.lit(horizon))).alias("target_ts"),
        F.lead(col, horizon).over(_w()).alias(name),
    ]


def calendar_exprs(ts: str = TS) -> list[Column]:
    two_pi = 2.0 * math.pi
    h = F.hour(ts).cast("double")
    m = F.month(ts).cast("double")
    return [
        F.sin(F.lit(two_pi) * h / 24.0).alias("hour_sin"),
        F.cos(F.lit(two_pi) * h / 24.0).alias("hour_cos"),
        F.sin(F.lit(two_pi) * m / 12.0).alias("month_sin"),
        F.cos(F.lit(two_pi) * m / 12.0).alias("month_cos"),
    ]


def filled_grid(clean: DataFrame, limit: int = 3) -> DataFrame:
    """Hourly grid with ``pm25_filled`` and ``temp_filled`` (a 3-hour causal fill)."""
    grid = hourly_grid(clean, ["pm25", "temp"])
    return grid.select(
        SERIES_KEY,
        TS,
        "present",
        ffill_expr("pm25", limit).alias("pm25_filled"),
        ffill_expr("temp", limit).alias("temp_filled"),
    )


def stats_frame(filled: DataFrame, horizon: int = 24) -> DataFrame:
    """Rolling statistics and the future value on the filled grid."""
    feature_ts, target_ts, future = future_exprs("pm25_filled", horizon)
    rows = filled.select(SERIES_KEY, TS, "pm25_filled", "temp_filled", future)
    rolled = with_rolling_stats(rows, {"pm25_filled": "pm25", "temp_filled": "temperature"})
    return rolled.select(SERIES_KEY, TS, *ROLLING_STATS, feature_ts, target_ts, "future_pm25")
