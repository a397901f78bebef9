"""Explicit schemas and readers for the study's tables.

Every job reads its inputs with a fixed schema, so a delivery whose layout drifts
fails at the scan rather than deep inside a window or a model fit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

OBSERVATIONS_SCHEMA = T.StructType(
    [
        T.StructField("no", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("pm25", T.DoubleType()),
        T.StructField("pm10", T.DoubleType()),
        T.StructField("so2", T.DoubleType()),
        T.StructField("no2", T.DoubleType()),
        T.StructField("co", T.DoubleType()),
        T.StructField("o3", T.DoubleType()),
        T.StructField("temp", T.DoubleType()),
        T.StructField("pres", T.DoubleType()),
        T.StructField("dewp", T.DoubleType()),
        T.StructField("rain", T.DoubleType()),
        T.StructField("wd", T.StringType()),
        T.StructField("wspm", T.DoubleType()),
        T.StructField("station", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

STATIONS_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("station", T.StringType()),
        T.StructField("city_id", T.LongType()),
        T.StructField("district", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("elevation_m", T.DoubleType()),
        T.StructField("opened_on", T.DateType()),
        T.StructField("has_model", T.BooleanType()),
    ]
)

CITIES_SCHEMA = T.StructType(
    [
        T.StructField("city_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("utc_offset", T.StringType()),
        T.StructField("population", T.LongType()),
    ]
)

AQI_BANDS_SCHEMA = T.StructType(
    [
        T.StructField("band_id", T.IntegerType()),
        T.StructField("band", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("lower_exclusive", T.DoubleType()),
        T.StructField("upper_inclusive", T.DoubleType()),
        T.StructField("color", T.StringType()),
        T.StructField("advice", T.StringType()),
    ]
)

PREDICTIONS_SCHEMA = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("y_true", T.IntegerType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("y_pred", T.IntegerType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("model", T.StringType()),
        T.StructField("seed", T.IntegerType()),
        T.StructField("train_size", T.IntegerType()),
        T.StructField("original_index", T.LongType()),
    ]
)

SELECTION_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("study", T.StringType()),
        T.StructField("model_family", T.StringType()),
        T.StructField("model_id", T.StringType()),
        T.StructField("feature_group", T.StringType()),
        T.StructField("seed", T.IntegerType()),
        T.StructField("train_size", T.IntegerType()),
        T.StructField("c", T.DoubleType()),
        T.StructField("class_weight", T.StringType()),
        T.StructField("gamma", T.StringType()),
        T.StructField("angular_scaler", T.StringType()),
        T.StructField("reps", T.IntegerType()),
        T.StructField("feature_map", T.StringType()),
        T.StructField("entanglement", T.StringType()),
        T.StructField("config_id", T.StringType()),
        T.StructField("val_auprc", T.DoubleType()),
        T.StructField("val_recall_extreme", T.DoubleType()),
        T.StructField("val_f2", T.DoubleType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("kernel_seconds", T.DoubleType()),
        T.StructField("selection_split", T.StringType()),
    ]
)

ENCODED_SAMPLES_SCHEMA = T.StructType(
    [
        T.StructField("sample_id", T.LongType()),
        T.StructField("study", T.StringType()),
        T.StructField("config_id", T.StringType()),
        T.StructField("dims", T.IntegerType()),
        T.StructField("scaler", T.StringType()),
        T.StructField("seed", T.IntegerType()),
        T.StructField("partition", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("target", T.IntegerType()),
        T.StructField("x", T.ArrayType(T.DoubleType())),
    ]
)

COMPONENT_SAMPLES_SCHEMA = T.StructType(
    [
        T.StructField("sample_id", T.LongType()),
        T.StructField("study", T.StringType()),
        T.StructField("partition", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("future_pm25", T.DoubleType()),
        T.StructField("target", T.IntegerType()),
        T.StructField("pc", T.ArrayType(T.DoubleType())),
    ]
)

SCHEMAS = {
    "observations": OBSERVATIONS_SCHEMA,
    "stations": STATIONS_SCHEMA,
    "cities": CITIES_SCHEMA,
    "aqi_bands": AQI_BANDS_SCHEMA,
    "predictions": PREDICTIONS_SCHEMA,
    "selection_runs": SELECTION_RUNS_SCHEMA,
    "encoded_samples": ENCODED_SAMPLES_SCHEMA,
    "component_samples": COMPONENT_SAMPLES_SCHEMA,
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")
