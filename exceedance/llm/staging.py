"""Reading the text tables and keeping intermediate results in shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from exceedance.session import work_dir


def read_text_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``{root}/{name}.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared working folder and read back.

    Later steps read the files instead of repeating the work, and the files outlive
    any executor.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark, purpose)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
