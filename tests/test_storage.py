"""Stores and readers: late-delivery merge, ingest manifest, prediction store and files, versioned tables."""

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F
from exceedance.sources import files as FS
from exceedance.sources import predictions as PR
from exceedance.tables import OBSERVATIONS_SCHEMA, STATIONS_SCHEMA

T0 = dt.datetime(2024, 6, 1)


def _raw(spark, rows):
    full = []
    for station, day, hour, pm25, received, source in rows:
        full.append((1, 2024, 6, day, hour, pm25, None, None, None, None, None, 10.0, None, None, None, "n", None,
                     station, "Town", source, received))
    return spark.createDataFrame(full, OBSERVATIONS_SCHEMA)


def _stations(spark):
    return spark.createDataFrame([(1, "Town 00-001", 1, None, 0.0, 0.0, None, dt.date(2020, 1, 1), True)], STATIONS_SCHEMA)


def test_prediction_store_replaces_only_rewritten_runs(spark, tmp_dir):
    schema = "station string, timestamp timestamp_ntz, y_true int, score double, y_pred int, threshold double, model string, seed int, train_size int, original_index bigint"
    rows = [("s", T0 + dt.timedelta(hours=i), i % 2, 0.1 * i, i % 2, 0.5, m, 42, 200, i) for i in range(4) for m in ("a", "b")]
    path = os.path.join(tmp_dir, "preds")
    df = spark.createDataFrame(rows + rows[:1], schema)  # one exact repeat
    PR.write_prediction_runs(df, path)
    assert PR.read_prediction_runs(spark, path).count() == 8
    PR.write_prediction_runs(df.filter("model = 'a' and original_index < 2"), path)
    back = PR.read_prediction_runs(spark, path).groupBy("model").count().toPandas().set_index("model")["count"]
    assert back["a"] == 2 and back["b"] == 4


def test_versioned_table_reads_latest_complete_version(spark, tmp_dir):
    path = os.path.join(tmp_dir, "features")
    FS.write_versioned(spark, spark.range(3).withColumn("partition", F.lit("train")), path, ["partition"])
    FS.write_versioned(spark, spark.range(5).withColumn("partition", F.lit("test")), path, ["partition"])
    back = FS.read_versioned(spark, path)
    assert back.count() == 5 and back.select("partition").distinct().first()[0] == "test"
