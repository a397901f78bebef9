"""Sample registry: fixed evaluation sets and per-seed train samples, drawn once and reloaded.

Evaluation sets are partitioned by partition name (seed and size null), train rows by
seed and size. A run already present is read back, never redrawn; missing runs are drawn
and added in one commit, so a stop leaves either all of them or none.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exceedance.session import checkpoint_root
from exceedance.sources import store

EVAL_SCHEMA = "station_id bigint, ts timestamp_ntz, target int, partition string"
TRAIN_SCHEMA = "station_id bigint, ts timestamp_ntz, target int, seed int, train_size int"


def default_location(spark: SparkSession, root: str) -> str:
    """The registry folder for the tables under ``root``, inside the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/exceedance/sample_registry/{store.fingerprint(root)}"
