"""Store of model predictions by run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from exceedance.sources.partition_log import PartitionLog

RUN = ["model", "seed", "train_size"]
SCHEMA = ("station string, timestamp timestamp_ntz, y_true int, score double, y_pred int, threshold double, "
          "model string, seed int, train_size int, original_index bigint")


def write_prediction_runs(preds: DataFrame, path: str) -> None:
    """Store distinct prediction rows by run; the runs present in ``preds`` are replaced in one step."""
    PartitionLog(path, SCHEMA, RUN).commit(preds.dropDuplicates())


def read_prediction_runs(spark: SparkSession, path: str) -> DataFrame:
    return PartitionLog(path, SCHEMA, RUN).read(spark)
