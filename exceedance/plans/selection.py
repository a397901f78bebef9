"""Selection jobs over the validation results in ``selection_runs``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from exceedance.operators import selection as S
from exceedance.tables import read_table


def _runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "selection_runs")


def freeze_selection(spark: SparkSession, root: str) -> DataFrame:
    """Frozen settings per study and model across selection seeds."""
    return S.freeze_selection(_runs(spark, root))


def rank_configs(spark: SparkSession, root: str) -> DataFrame:
    """Kernel configurations ranked per study on validation results."""
    return S.rank_configs(_runs(spark, root))


def best_per_group(spark: SparkSession, root: str) -> DataFrame:
    """Best model per study and family, and overall."""
    return S.best_per_group(freeze_selection(spark, root))


def attach_frozen_params(spark: SparkSession, root: str) -> DataFrame:
    """Finalists per study with their frozen settings; fails on a finalist without them."""
    frozen = freeze_selection(spark, root)
    return S.attach_frozen_params(frozen, S.best_per_group(frozen))
