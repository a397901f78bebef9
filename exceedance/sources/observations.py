"""Ingest of raw hourly station deliveries into one clean, keyed table.

Raw rows are placed (station name matched to ``stations``, hour built from the date
parts), rows that cannot be placed are quarantined with a reason, measures are
cleaned (NaN -> null, wind direction normalised) and repeated deliveries of a
station-hour are resolved: the first delivery for the plain ingest, the latest one
for the merge of late and corrected batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exceedance.functions.columns import clean_double, station_key

MEASURES = ["pm25", "pm10", "so2", "no2", "co", "o3", "temp", "pres", "dewp", "rain", "wspm"]
CLEAN_COLUMNS = ["station_id", "ts", *MEASURES, "wd", "received_at"]
KEY = ["station_id", "ts"]


def place_rows(raw: DataFrame, stations: DataFrame) -> DataFrame:
    """Attach ``station_id``, the hour ``ts`` and a quarantine ``reason`` to raw rows.

    ``reason`` is 'bad_date' when the date parts do not form a real calendar hour,
    'unknown_station' when the trimmed, case-folded name matches no station, and
    null for rows that can be placed. The stations side is a dimension; Spark
    broadcasts it only while its measured size is under the broadcast threshold.
    """
    names = stations.select(station_key("station").alias("_skey"), "station_id")
    ts = F.try_make_timestamp_ntz(
        F.col("year"), F.col("month"), F.col("day"), F.col("hour"), F.lit(0), F.lit(0)
    )
    return (
        raw.withColumn("_skey", station_key("station"))
        .join(names, "_skey", "left")
        .drop("_skey")
        .withColumn("ts", ts)
        .withColumn(
            "reason",
            F.when(F.col("ts").isNull(), F.lit("bad_date"))
            .when(F.col("station_id").isNull(), F.lit("unknown_station")),
        )
    )


def clean_measures(placed: DataFrame) -> DataFrame:
    """Placed rows in the clean layout: NaN as null, ``wd`` trimmed and upper-cased."""
    return placed.select(
        "station_id",
        "ts",
        *[clean_double(m).alias(m) for m in MEASURES],
        F.upper(F.trim("wd")).alias("wd"),
        "received_at",
    )


def _tie_break(latest: bool, prefer: list[Column]) -> list[Column]:
    order = F.desc_nulls_last if latest else F.asc_nulls_first
    return [order("received_at"), *prefer] + [order(c) for c in [*MEASURES, "wd"]]


def pick_delivery(rows: DataFrame, latest: bool, prefer: list[Column] = []) -> DataFrame:
    """One row per station-hour: the first (or latest) delivery by ``received_at``.

    Exact repeats collapse. Remaining ties are broken by ``prefer``, then on the measure values, so the
    result is the same on every run and layout. The window is keyed by station and
    hour, so no task holds more than one key's handful of deliveries.
    """
    w = Window.partitionBy(*KEY).orderBy(*_tie_break(latest, prefer))
    return rows.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def ingest_observations(raw: DataFrame, stations: DataFrame) -> DataFrame:
    """Clean observation table: placed rows only, first delivery per station-hour."""
    placed = place_rows(raw, stations).filter(F.col("reason").isNull())
    return pick_delivery(clean_measures(placed), latest=False).select(*CLEAN_COLUMNS)


def latest_observations(raw: DataFrame, stations: DataFrame) -> DataFrame:
    """Clean observation table holding the latest delivery per station-hour."""
    placed = place_rows(raw, stations).filter(F.col("reason").isNull())
    return pick_delivery(clean_measures(placed), latest=True).select(*CLEAN_COLUMNS)


def quarantine_report(raw: DataFrame, stations: DataFrame) -> DataFrame:
    """Rows set aside by ingest, counted by source file and reason."""
    return (
        place_rows(raw, stations)
        .filter(F.col("reason").isNotNull())
        .groupBy("source_file", "reason")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )


def write_clean_table(clean: DataFrame, path: str, files_per_station_month: int = 1) -> None:
    """Write the clean table partitioned by station.

    Rows are spread by station and month before the write, so one very large
    station is written by many tasks instead of one. Overwrite makes a rerun
    (or a restart after a stop) produce exactly the same table.
    """
    spread = F.date_trunc("month", F.col("ts"))
    out = clean.repartition("station_id", spread) if files_per_station_month == 1 else clean
    out.write.mode("overwrite").partitionBy("station_id").parquet(path)
