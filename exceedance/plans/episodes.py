"""Pollution episodes: how well alerts caught them, and where each one began and how far it spread."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exceedance.operators import episodes as E
from exceedance.operators.metrics import distinct_predictions
from exceedance.plans import stations
from exceedance.sources.store import stored
from exceedance.tables import read_table


def alert_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Per run, the episodes caught, how late, and the alarms that were false."""
    return E.alert_episodes(distinct_predictions(read_table(spark, root, "predictions")))


def city_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Every city's episodes: first station, spread and peak."""
    thresholds = stations.percentile_label(spark, root).groupBy("station_id").agg(F.first("threshold").alias("threshold"))
    clean = stations.ingest_observations(spark, root).where("pm25 is not null").select("station_id", "ts", "pm25")
    places = read_table(spark, root, "stations").select("station_id", "city_id")
    readings = clean.join(thresholds.join(places, "station_id"), "station_id")
    return E.city_episodes(stored(readings.withColumn("extreme", F.col("pm25") >= F.col("threshold")), "city-readings"))
