"""Episodes: longest series of consecutive hours that meet a condition, and what happened in them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exceedance.functions.columns import safe_div
from exceedance.operators.metrics import RUN


def episode_start(holds: Column, keys: list[str], ts: str) -> Column:
    """First hour of the episode that a row belongs to, null where ``holds`` is not true.

    Rows must be unique by ``keys`` and ``ts``. A missing hour ends an episode. The rows of a
    key are sorted in one task, which the calendar bounds: a key has one row per hour.
    """
    in_order = Window.partitionBy(*keys).orderBy(ts)
    holds = F.coalesce(holds, F.lit(False))
    follows = F.coalesce(F.lag(holds).over(in_order) & (F.lag(ts).over(in_order) + F.expr("INTERVAL 1 HOUR") == F.col(ts)), F.lit(False))
    begins = F.when(holds & ~follows, F.col(ts))
    return F.when(holds, F.last(begins, ignorenulls=True).over(in_order))


def alert_episodes(preds: DataFrame, run: list[str] = RUN) -> DataFrame:
    """Per run: episodes of true exceedance and how alerts met them, and series of alerts (alarms).

    An episode is caught if an alert falls in one of its hours, and an alarm is false if none
    of its hours is a true exceedance. Both kinds of series are found in one pass over a run's
    hours and counted side by side.
    """
    true, alert = F.col("y_true") == 1, F.col("y_pred") == 1
    rows = preds.select(
        *run, "timestamp", true.alias("true"), alert.alias("alert"),
        episode_start(true, run, "timestamp").alias("episode"), episode_start(alert, run, "timestamp").alias("alarm"),
    )
    series = F.array(
        *[
            F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("first"), F.col(met).alias("met"))
            for kind, met in (("episode", "alert"), ("alarm", "true"))
        ]
    )
    met_at = F.min(F.when(F.col("s.met"), F.col("timestamp")))
    found = (
        rows.select(*run, "timestamp", F.explode(series).alias("s"))
        .groupBy(*run, "s.kind", "s.first")
        .agg(F.count(F.lit(1)).alias("hours"), met_at.alias("met_at"))
    )
    episode = (F.col("kind") == "episode") & F.col("first").isNotNull()
    alarm = (F.col("kind") == "alarm") & F.col("first").isNotNull()
    caught = F.count_if(episode & F.col("met_at").isNotNull())
    return found.groupBy(*run).agg(
        F.count_if(episode).alias("episodes"),
        caught.alias("caught"),
        safe_div(caught, F.count_if(episode)).alias("caught_rate"),
        F.avg(F.when(episode, F.timestamp_diff("HOUR", F.col("first"), F.col("met_at")))).alias("mean_delay"),
        F.coalesce(F.max(F.when(episode, F.col("hours"))), F.lit(0)).alias("longest"),
        F.count_if(alarm).alias("alarms"),
        F.count_if(alarm & F.col("met_at").isNull()).alias("false_alarms"),
    )


def city_episodes(readings: DataFrame) -> DataFrame:
    """Episodes of a city: hours in which at least half of its reporting stations are extreme.

    ``readings`` has one row per station and hour: city_id, station_id, ts, pm25 and ``extreme``.
    """
    since = episode_start(F.col("extreme"), ["station_id"], "ts")
    readings = readings.withColumn("since", since)
    hours = readings.groupBy("city_id", "ts").agg(F.count_if("extreme").alias("_over"), F.count(F.lit(1)).alias("_stations"))
    widespread = F.col("_over") * 2 >= F.col("_stations")
    hours = hours.select("city_id", "ts", episode_start(widespread, ["city_id"], "ts").alias("start_ts")).where("start_ts is not null")
    over = readings.where("extreme").join(hours, ["city_id", "ts"])
    # Of the stations extreme at the start, the one that has been for longest has the earliest ``since``.
    opening = F.when(F.col("ts") == F.col("start_ts"), F.struct("since", "station_id"))
    peak = F.max(F.struct("pm25", (-F.unix_seconds(F.col("ts").cast("timestamp"))).alias("sooner"), "ts"))
    found = over.groupBy("city_id", "start_ts").agg(
        F.max("ts").alias("end_ts"), F.count_distinct("station_id").alias("stations"), F.min(opening).alias("opening"), peak.alias("peak")
    )
    return found.select(
        "city_id",
        "start_ts",
        (F.timestamp_diff("HOUR", F.col("start_ts"), F.col("end_ts")) + 1).alias("hours"),
        "stations",
        F.col("opening.station_id").alias("first_station"),
        F.timestamp_diff("HOUR", F.col("opening.since"), F.col("start_ts")).alias("lead_hours"),
        F.col("peak.pm25").alias("peak_pm25"),
        F.col("peak.ts").alias("peak_ts"),
    )
