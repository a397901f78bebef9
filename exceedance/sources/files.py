"""Versioned tables, prediction-file scans and zipped delivery archives."""

from __future__ import annotations

import io
import time
import uuid
import zipfile

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from exceedance.session import ship_package
from exceedance.sources import store

PRED_NAME = r"^(.+)_(-?[0-9]+)_([0-9]+)\.csv$"
PRED_FILE_SCHEMA = "station string, timestamp timestamp_ntz, y_true int, score double, y_pred int, threshold double, original_index bigint"


# ---------------------------------------------------------------- versioned feature table

def new_stamp() -> str:
    """A name that sorts after those given earlier and is used once."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_versioned(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str]) -> str:
    """Write ``df`` as a new version under ``path`` and then add a pointer to it.

    The pointer appears by a file-system rename only after the version is
    complete, so a stop mid-write leaves the previous version the one readers see.
    Returns the version folder.
    """
    stamp = new_stamp()
    version = f"{path.rstrip('/')}/data/{stamp}"
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(version)
    store.write_pointer(spark, f"{path.rstrip('/')}/current", version, stamp)
    return version


def read_versioned(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(store.latest_pointer(spark, f"{path.rstrip('/')}/current").strip())


# ---------------------------------------------------------------- prediction files

def read_prediction_files(spark: SparkSession, folder: str, train_size: int | None = None) -> DataFrame:
    """Rows of every ``{model}_{seed}_{train_size}.csv`` below ``folder``, run keys parsed from the name.

    Names are parsed from the right, so a model name may contain underscores;
    files whose names do not end in ``_integer_integer.csv`` are skipped. A size
    filter prunes on the parsed name before rows are used.
    """
    raw = (spark.read.schema(PRED_FILE_SCHEMA).option("header", True).option("recursiveFileLookup", True)
           .option("pathGlobFilter", "*.csv").csv(folder).withColumn("_name", F.col("_metadata.file_name")))
    parsed = raw.select(
        "*",
        F.regexp_extract("_name", PRED_NAME, 1).alias("model"),
        F.regexp_extract("_name", PRED_NAME, 2).try_cast("int").alias("seed"),
        F.regexp_extract("_name", PRED_NAME, 3).try_cast("int").alias("train_size"),
    ).filter(F.col("_name").rlike(PRED_NAME) & F.col("seed").isNotNull() & F.col("train_size").isNotNull())
    if train_size is not None:
        parsed = parsed.filter(F.col("train_size") == train_size)
    return parsed.select("station", "timestamp", "y_true", "score", "y_pred", "threshold", "model", "seed", "train_size")


# ---------------------------------------------------------------- zipped delivery archives

ARCHIVE_ROW = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("pm25", T.DoubleType()),
    T.StructField("source_file", T.StringType()),
])


class MissingMember(ValueError):
    """An archive holds no CSV member for a wanted station code."""


def _pick_members(names: list[str], codes: list[str], archive: str) -> list[str]:
    picked = []
    for code in codes:
        hit = next((n for n in names if n.lower().endswith(".csv") and code.lower() in n.rsplit("/", 1)[-1].lower()), None)
        if hit is None:
            raise MissingMember(f"archive {archive} has no CSV member for station code {code}")
        if hit not in picked:
            picked.append(hit)
    return picked


def read_archives(spark: SparkSession, pattern: str, codes: list[str] | dict[str, list[str]]) -> DataFrame:
    """Rows of the CSV members chosen from many ZIP archives, read in parallel, one task per archive.

    For each archive and wanted station code, the first CSV member in archive order
    whose base name contains the code (ignoring case) is read; an archive without
    such a member fails the job naming the archive and the code. ``codes`` is one
    list for every archive, or a list per archive file name. Rows are yielded in
    chunks, so a large member never sits in memory as one frame.
    """
    ship_package(spark)
    per_archive = codes if isinstance(codes, dict) else None
    common = None if isinstance(codes, dict) else list(codes)
    cols = [f.name for f in ARCHIVE_ROW.fields]

    def read(batches):
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                name = path.rsplit("/", 1)[-1]
                wanted = per_archive.get(name, []) if per_archive is not None else common
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    for member in _pick_members(zf.namelist(), wanted, name):
                        with zf.open(member) as fh:
                            for chunk in pd.read_csv(fh, chunksize=50_000, na_values=["NA"]):
                                chunk = chunk.rename(columns=str.lower)
                                out = pd.DataFrame({c: chunk.get(c) for c in cols[:-1]})
                                out["source_file"] = member.rsplit("/", 1)[-1]
                                yield out.astype({"year": "Int32", "month": "Int32", "day": "Int32", "hour": "Int32",
                                                  "pm25": "float64", "station": "string"})

    files = spark.read.format("binaryFile").load(pattern).select("path", "content")
    return files.repartition(F.col("path")).mapInPandas(read, ARCHIVE_ROW)
