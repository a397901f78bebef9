"""Time splits, leakage purge, split audit and the train-fitted extreme label."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exceedance.functions.columns import safe_div

PARTITIONS = ["train", "validation", "test"]


def temporal_split(
    rows: DataFrame,
    key: str = "station_id",
    ts: str = "ts",
    train_fraction: float = 0.6,
    validation_fraction: float = 0.2,
    test_fraction: float = 0.2,
) -> DataFrame:
    """Label each key's rows, in time order, train / validation / test.

    Of n rows, the first floor(n * train_fraction) are train, the next
    floor(n * validation_fraction) validation and the rest test. Fractions are
    doubles (a SQL decimal literal would round differently) and must sum to 1.
    """
    if abs(train_fraction + validation_fraction + test_fraction - 1.0) > 1e-9:
        raise ValueError("split fractions must sum to 1")
    w = Window.partitionBy(key).orderBy(ts)
    n = F.count(F.lit(1)).over(Window.partitionBy(key))
    pos = F.row_number().over(w)
    n_train = F.floor(n.cast("double") * F.lit(float(train_fraction)))
    n_val = F.floor(n.cast("double") * F.lit(float(validation_fraction)))
    return (
        rows.withColumn("position", pos.cast("bigint"))
        .withColumn("_n_train", n_train)
        .withColumn("_n_val", n_val)
        .withColumn(
            "partition",
            F.when(F.col("position") <= F.col("_n_train"), F.lit("train"))
            .when(F.col("position") <= F.col("_n_train") + F.col("_n_val"), F.lit("validation"))
            .otherwise(F.lit("test")),
        )
        .drop("_n_train", "_n_val")
    )


def _next_start() -> F.Column:
    return (
        F.when(F.col("partition") == "train", F.col("_first_val"))
        .when(F.col("partition") == "validation", F.col("_first_test"))
    )


def purge_flags(split: DataFrame, key: str = "station_id", ts: str = "ts", target_ts: str = "target_ts") -> DataFrame:
    """Mark rows whose target time reaches into the next partition (``kept`` false).

    Train rows are checked against the first validation hour, validation rows
    against the first test hour; test rows are always kept.
    """
    whole = Window.partitionBy(key)
    first = lambda partition: F.min(F.when(F.col("partition") == partition, F.col(ts))).over(whole)
    return (
        split.withColumns({"_first_val": first("validation"), "_first_test": first("test")})
        .withColumn("_next", _next_start())
        .withColumn("kept", F.col("_next").isNull() | (F.col(target_ts) < F.col("_next")))
    )


def temporal_purge(split: DataFrame, key: str = "station_id", ts: str = "ts", target_ts: str = "target_ts") -> DataFrame:
    """Rows that survive the purge, with the helper columns removed."""
    return purge_flags(split, key, ts, target_ts).filter("kept").drop("_first_val", "_first_test", "_next", "kept")


def split_audit(flagged: DataFrame, key: str = "station_id", ts: str = "ts", target_ts: str = "target_ts") -> DataFrame:
    """One row per key and partition: counts before and after the purge, boundaries, leak flags.

    ``flagged`` is the output of :func:`purge_flags`. ``leak`` re-checks the kept rows
    against the next partition's first hour and must be false.
    """
    kept = F.col("kept")
    leak_row = kept & F.col("_next").isNotNull() & (F.col(target_ts) >= F.col("_next"))
    out = flagged.groupBy(key, "partition").agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(kept).alias("rows_after"),
        F.min(F.when(kept, F.col(ts))).alias("first_ts"),
        F.max(F.when(kept, F.col(ts))).alias("last_ts"),
        F.max(F.when(kept, F.col(target_ts))).alias("max_target_ts"),
        F.coalesce(F.max(leak_row), F.lit(False)).alias("leak"),
    )
    return out.select(
        key,
        "partition",
        "rows_before",
        "rows_after",
        (F.col("rows_before") - F.col("rows_after")).alias("removed"),
        "first_ts",
        "last_ts",
        "max_target_ts",
        "leak",
        (F.col("rows_after") == 0).alias("empty"),
    )


def assert_clean_audit(audit: DataFrame, key: str = "station_id", allow_empty: bool = False) -> DataFrame:
    """Strict mode: the audit, failing the job when a partition leaks or, unless allowed, is empty.

    Partition overlap is covered by ``leak`` together with the time order of the
    split: a kept row's target may never reach the next partition's first hour.
    """
    bad = F.col("leak") if allow_empty else F.col("leak") | F.col("empty")
    msg = F.concat(F.lit("split audit failed for "), F.col(key).cast("string"), F.lit(" "), F.col("partition"))
    # A filter is evaluated whatever columns are read later; an unused column would be pruned.
    return audit.filter(F.when(bad, F.raise_error(msg).cast("boolean")).otherwise(F.lit(True)))


def percentile_label(
    purged: DataFrame,
    key: str = "station_id",
    value: str = "future_pm25",
    percentile: float = 0.9,
) -> DataFrame:
    """Threshold = exact interpolated percentile of train ``value`` per key; label all rows.

    Only train rows enter the threshold, so validation and test never move it. Keys without
    train rows are left out.
    """
    train, whole = F.col("partition") == "train", Window.partitionBy(key)
    threshold = F.percentile(F.when(train, F.col(value)), float(percentile)).over(whole)
    return (
        purged.withColumns({"threshold": threshold, "_fitted": F.max(train).over(whole)})
        .filter("_fitted")
        .drop("_fitted")
        .withColumn("target", (F.col(value) >= F.col("threshold")).cast("int"))
    )


def approx_percentile_label(
    purged: DataFrame,
    key: str = "station_id",
    value: str = "future_pm25",
    percentile: float = 0.9,
    accuracy: int = 10000,
) -> DataFrame:
    """As :func:`percentile_label` but with a bounded-memory approximate quantile.

    ``percentile_approx`` with accuracy 10000 returns an observed value whose rank
    error is at most n / 10000, inside the 0.001 * n tolerance this job promises.
    One row per key with the threshold and the number of train positives.
    """
    train = purged.filter(F.col("partition") == "train")
    thr = train.groupBy(key).agg(F.percentile_approx(value, float(percentile), accuracy).alias("threshold"))
    return (
        train.join(thr, key)
        .groupBy(key, "threshold")
        .agg(F.count_if(F.col(value) >= F.col("threshold")).alias("positives"))
    )


def partition_profile(labelled: DataFrame, key: str = "station_id", ts: str = "ts") -> DataFrame:
    """Rows, period, positives and positive rate per key and partition."""
    out = labelled.groupBy(key, "partition").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(ts).alias("first_ts"),
        F.max(ts).alias("last_ts"),
        F.count_if(F.col("target") == 1).alias("positives"),
        F.first("threshold").alias("threshold"),
    )
    return out.select(
        key, "partition", "rows", "first_ts", "last_ts", "positives",
        safe_div(F.col("positives"), F.col("rows")).alias("rate"), "threshold",
    )
