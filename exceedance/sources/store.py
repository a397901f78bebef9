"""File-system helpers for stores kept under a shared folder (any Hadoop file system)."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from exceedance.session import work_dir


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    """True when there is a file or folder at ``path``; a stopped write may have left it."""
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def fingerprint(*parts: str) -> str:
    """Short stable id of the given texts (used to key a store by its inputs)."""
    return hashlib.sha1("\x1f".join(parts).encode()).hexdigest()[:16]


def write_pointer(spark: SparkSession, folder: str, text: str, stamp: str) -> None:
    """Add a pointer file named ``stamp`` holding ``text`` under ``folder``, made visible by one rename.

    Readers take the greatest pointer name, so the newest complete pointer wins;
    nothing is overwritten or deleted.
    """
    jvm = spark.sparkContext._jvm
    final, fs = _fs(spark, f"{folder.rstrip('/')}/{stamp}")
    tmp = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/_tmp_{stamp}")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode()))
    out.close()
    if not fs.rename(tmp, final):
        raise OSError(f"could not publish {final}")


def has_pointer(spark: SparkSession, folder: str) -> bool:
    """True when a finished write has published a pointer under ``folder``."""
    p, fs = _fs(spark, folder)
    return fs.exists(p) and any(not s.getPath().getName().startswith("_") for s in fs.listStatus(p))


def latest_pointer(spark: SparkSession, folder: str) -> str:
    """Text of the greatest pointer under ``folder``."""
    p, fs = _fs(spark, folder)
    names = sorted(s.getPath().getName() for s in fs.listStatus(p) if not s.getPath().getName().startswith("_"))
    if not names:
        raise FileNotFoundError(f"no pointer under {folder}")
    q, _ = _fs(spark, f"{folder.rstrip('/')}/{names[-1]}")
    jio = spark.sparkContext._jvm.java.io
    reader = jio.BufferedReader(jio.InputStreamReader(fs.open(q)))
    text = reader.readLine()
    reader.close()
    return text


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared working folder and read back, for frames that several steps read."""
    spark = df.sparkSession
    path = f"{work_dir(spark, purpose)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
