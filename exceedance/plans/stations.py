"""Station pipeline jobs: ingest, hourly grid, features, split, purge, label, profiles.

Each function takes ``(spark, root)`` where ``root`` is the folder holding the
study's tables, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exceedance.functions.columns import safe_div, station_key
from exceedance.operators import bands as B
from exceedance.operators import series as S
from exceedance.operators import splits as P
from exceedance.sources import observations as O
from exceedance.tables import read_table

LAGS = (1, 6, 12, 24)
LAG_COLUMNS = [f"{c}_lag_{k}" for c in ("pm25", "temp") for k in LAGS]


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return O.ingest_observations(read_table(spark, root, "observations"), read_table(spark, root, "stations"))


def _filled(spark: SparkSession, root: str) -> DataFrame:
    return S.filled_grid(_clean(spark, root))


def _stats(spark: SparkSession, root: str) -> DataFrame:
    return S.stats_frame(_filled(spark, root))


def _usable(spark: SparkSession, root: str) -> DataFrame:
    return usable_rows(_stats(spark, root))


def usable_rows(stats: DataFrame) -> DataFrame:
    """Hours with all rolling statistics and a known value 24 hours later."""
    cond = F.col("future_pm25").isNotNull()
    for c in S.ROLLING_STATS:
        cond = cond & F.col(c).isNotNull()
    return stats.filter(cond)


def _split(spark: SparkSession, root: str) -> DataFrame:
    return P.temporal_split(_usable(spark, root))


def flagged_rows(spark: SparkSession, root: str) -> DataFrame:
    """Split rows with ``kept``, false where the purge takes them out."""
    return P.purge_flags(_split(spark, root))


def _labelled(spark: SparkSession, root: str) -> DataFrame:
    kept = flagged_rows(spark, root).filter("kept").drop("_first_val", "_first_test", "_next", "kept")
    return P.percentile_label(kept)


def ingest_observations(spark: SparkSession, root: str) -> DataFrame:
    """Clean, keyed observation table (first delivery per station-hour)."""
    return _clean(spark, root)


def quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows set aside by ingest, by source file and reason."""
    return O.quarantine_report(read_table(spark, root, "observations"), read_table(spark, root, "stations"))


def hourly_grid(spark: SparkSession, root: str) -> DataFrame:
    """Regular hourly grid per station with pm25, temp and a presence flag."""
    return S.hourly_grid(_clean(spark, root), ["pm25", "temp"])


def forward_fill(spark: SparkSession, root: str) -> DataFrame:
    """Causal 3-hour fill of pm25 and temp on the hourly grid."""
    return _filled(spark, root).select("station_id", "ts", "pm25_filled", "temp_filled")


def lag_features(spark: SparkSession, root: str) -> DataFrame:
    """Filled pm25 and temp 1, 6, 12 and 24 hours earlier."""
    f = _filled(spark, root)
    return f.select(
        "station_id",
        "ts",
        *S.lag_exprs("pm25_filled", LAGS, "pm25"),
        *S.lag_exprs("temp_filled", LAGS, "temp"),
    )


def rolling_mean_std(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 6- and 24-hour mean and sample std of filled pm25 and temp."""
    f = _filled(spark, root)
    return f.select(
        "station_id",
        "ts",
        *S.rolling_mean_std_exprs("pm25_filled", (6, 24), "pm25"),
        *S.rolling_mean_std_exprs("temp_filled", (6, 24), "temp"),
    )


def rolling_stats(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 24-hour min, max, median and variance, gated on 12 present values."""
    return _stats(spark, root).select("station_id", "ts", *S.ROLLING_STATS)


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """Cyclic hour and month encodings of every clean observation."""
    return _clean(spark, root).select("station_id", "ts", *S.calendar_exprs())


def future_target(spark: SparkSession, root: str) -> DataFrame:
    """Filled pm25 24 hours ahead, with the feature and target hours."""
    return _stats(spark, root).select("station_id", "ts", "feature_ts", "target_ts", "future_pm25")


def temporal_split(spark: SparkSession, root: str) -> DataFrame:
    """60/20/20 time split of each station's usable rows."""
    return _split(spark, root).select("station_id", "ts", "position", "partition")


def split_audit(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Purge counts, boundaries and leak flags per station and partition.

    With ``strict``, reading the result fails if a partition is empty or leaks.
    """
    audit = P.split_audit(flagged_rows(spark, root))
    return P.assert_clean_audit(audit) if strict else audit


def percentile_label(spark: SparkSession, root: str) -> DataFrame:
    """Train P90 of future pm25 per station and the extreme label on purged rows."""
    return _labelled(spark, root).select("station_id", "ts", "partition", "future_pm25", "threshold", "target")


def partition_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, period, positives and rate per station and partition of the labelled data."""
    return P.partition_profile(_labelled(spark, root))


PURGED_COLUMNS = ["station_id", "ts", "feature_ts", "target_ts", *S.ROLLING_STATS, "future_pm25", "partition", "threshold", "target"]


def prepare_purged_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Labelled, purged rolling-statistics table used by the two-stage benchmark."""
    return _labelled(spark, root).select(*PURGED_COLUMNS)


def approx_percentile_label(spark: SparkSession, root: str) -> DataFrame:
    """Per-station threshold from a bounded-memory approximate train quantile."""
    kept = flagged_rows(spark, root).filter("kept")
    return P.approx_percentile_label(kept)


def missing_report(spark: SparkSession, root: str) -> DataFrame:
    """Null count and rate per station and measure over the hourly grid.

    The grid need not be materialised: a station's grid has one row per hour of its
    span, so nulls = span hours - present non-null values.
    """
    clean = _clean(spark, root)
    agg = clean.groupBy("station_id").agg(
        (F.timestamp_diff("HOUR", F.min("ts"), F.max("ts")) + 1).alias("total"),
        *[F.count(c).alias(c) for c in O.MEASURES],
    )
    long = agg.unpivot(["station_id", "total"], O.MEASURES, "column", "nonnull")
    return long.select(
        "station_id",
        "column",
        (F.col("total") - F.col("nonnull")).alias("nulls"),
        "total",
        safe_div(F.col("total") - F.col("nonnull"), F.col("total")).alias("rate"),
    )


def assign_band(spark: SparkSession, root: str) -> DataFrame:
    """PM2.5 health band of every clean observation."""
    clean = _clean(spark, root).select("station_id", "ts", "pm25")
    return B.assign_band(clean, read_table(spark, root, "aqi_bands")).select("station_id", "ts", "pm25", "band_id", "band")


def band_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Rows and share per city and health band."""
    banded = assign_band(spark, root)
    return B.band_distribution(banded, read_table(spark, root, "stations")).select("city_id", "band_id", "band", "rows", "share")


def band_targets(spark: SparkSession, root: str) -> DataFrame:
    """Extreme, bad-air and good-vs-moderate labels per labelled row."""
    return B.band_targets(_labelled(spark, root), read_table(spark, root, "aqi_bands"))


def station_exceedance_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of clean hours at or above the station's train P90, by station and year."""
    clean = _clean(spark, root).filter(F.col("pm25").isNotNull())
    thr = _labelled(spark, root).groupBy("station_id").agg(F.first("threshold").alias("threshold"))
    stations = read_table(spark, root, "stations").select("station_id", "city_id")
    out = (
        clean.join(thr, "station_id")
        .join(stations, "station_id", "left")
        .groupBy("station_id", "city_id", F.year("ts").alias("year"))
        .agg(F.count(F.lit(1)).alias("hours"), F.count_if(F.col("pm25") >= F.col("threshold")).alias("over"))
    )
    return out.withColumn("rate", safe_div(F.col("over"), F.col("hours")))


def enrich_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Every predicted exceedance with station, city, country and the current band."""
    preds = read_table(spark, root, "predictions").dropDuplicates().filter(F.col("y_pred") == 1)
    stations = read_table(spark, root, "stations").select(station_key("station").alias("_skey"), "station_id", "city_id")
    cities = read_table(spark, root, "cities").select("city_id", "city", "country")
    band = assign_band(spark, root).select("station_id", F.col("ts").alias("timestamp"), "band")
    return (
        preds.withColumn("_skey", station_key("station"))
        .join(stations, "_skey", "left")
        .join(cities, "city_id", "left")
        .join(band, ["station_id", "timestamp"], "left")
        .select("station", "timestamp", "model", "seed", "train_size", "score", "threshold",
                "station_id", "city", "country", "band")
    )


def impute_median(spark: SparkSession, root: str) -> DataFrame:
    """Nulls in the lag features replaced by the station's train median of the column."""
    labelled = _labelled(spark, root).select("station_id", "ts", "partition")
    lags = lag_features(spark, root)
    rows = labelled.join(lags, ["station_id", "ts"])
    from exceedance.operators.transforms import impute_median as impute

    return impute(rows, "station_id", LAG_COLUMNS).select("station_id", "ts", "partition", *LAG_COLUMNS)


def prepare_lag_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Unpurged lag / rolling / calendar feature table with the train P90 label.

    All eleven measures are filled (3 hours), lagged (1, 6, 12, 24), and summarised
    by trailing 6- and 24-hour mean and std; with the current value and four
    calendar columns that gives 103 features. Rows need a future value; the split is
    60/20/20 without a purge; missing features take the train median; the label is
    the train P90 of future pm25.
    """
    from exceedance.operators.transforms import impute_median as impute

    clean = _clean(spark, root)
    grid = S.hourly_grid(clean, O.MEASURES)
    filled = grid.select("station_id", "ts", *[S.ffill_expr(m).alias(m) for m in O.MEASURES])
    feats = filled.select(
        "station_id",
        "ts",
        *[F.col(m) for m in O.MEASURES],
        *[e for m in O.MEASURES for e in S.lag_exprs(m, LAGS)],
        *[e for m in O.MEASURES for e in S.rolling_mean_std_exprs(m, (6, 24))],
        *S.calendar_exprs(),
        *S.future_exprs("pm25", 24),
    )
    usable = feats.filter(F.col("future_pm25").isNotNull())
    split = P.temporal_split(usable)
    feature_cols = [c for c in feats.columns if c not in ("station_id", "ts", "feature_ts", "target_ts", "future_pm25")]
    imputed = impute(split, "station_id", feature_cols)
    return P.percentile_label(imputed)
