"""Evaluation and comparison jobs over stored per-row predictions.

A run is (station, model, seed, train_size). Exact repeats of prediction rows are
removed first, so a row delivered twice counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exceedance.operators import compare as C
from exceedance.operators import metrics as M
from exceedance.tables import read_table

CHALLENGER = "fidelity_zz_pca2"
BASELINE = "logistic_full"
PAIRWISE_BASELINES = ("svm_rbf_pca2", "logistic_pca2", "svm_rbf_full")


def _preds(spark: SparkSession, root: str) -> DataFrame:
    return M.distinct_predictions(read_table(spark, root, "predictions"))


def _pairs(spark: SparkSession, root: str, challenger: str = CHALLENGER, baseline: str = BASELINE) -> DataFrame:
    return C.pair_runs(read_table(spark, root, "predictions"), challenger, baseline)


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """tn, fp, fn, tp of the stored alerts per run."""
    return M.confusion(_preds(spark, root), M.RUN).select(*M.RUN, "tn", "fp", "fn", "tp")


def binary_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Threshold and ranking metrics of every run."""
    return M.binary_metrics(_preds(spark, root))


def pr_curve(spark: SparkSession, root: str) -> DataFrame:
    return M.pr_curve(_preds(spark, root))


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    return M.roc_curve(_preds(spark, root))


def best_threshold(spark: SparkSession, root: str) -> DataFrame:
    """The observed score maximising F2 per run."""
    return M.best_threshold(_preds(spark, root))


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    return M.threshold_sweep(_preds(spark, root))


def seed_ensemble(spark: SparkSession, root: str) -> DataFrame:
    return M.seed_ensemble(_preds(spark, root))


def seed_summary(spark: SparkSession, root: str) -> DataFrame:
    return M.seed_summary(binary_metrics(spark, root))


def size_curve(spark: SparkSession, root: str) -> DataFrame:
    return M.size_curve(binary_metrics(spark, root))


def leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return M.leaderboard(seed_summary(spark, root))


def apply_threshold(spark: SparkSession, root: str) -> DataFrame:
    return M.apply_threshold(_preds(spark, root))


def score_probability(spark: SparkSession, root: str) -> DataFrame:
    p = _preds(spark, root)
    return p.select("station", "timestamp", "model", "seed", "train_size",
                    M.probability(F.col("score"), F.col("model")).alias("probability"))


def pair_runs(spark: SparkSession, root: str) -> DataFrame:
    return _pairs(spark, root)


def metric_delta(spark: SparkSession, root: str) -> DataFrame:
    return C.metric_delta(_pairs(spark, root))


def seed_wins(spark: SparkSession, root: str) -> DataFrame:
    return C.seed_wins(metric_delta(spark, root))


def wilcoxon(spark: SparkSession, root: str) -> DataFrame:
    return C.wilcoxon(metric_delta(spark, root))


def block_resample(spark: SparkSession, root: str) -> DataFrame:
    """Block weights (b = 24, 1000 replicates, seed 42) per station, size and seed."""
    return C.block_resample(_pairs(spark, root), C.GROUP, ["timestamp"], 24, 1000, 42)


def bootstrap_delta(spark: SparkSession, root: str) -> DataFrame:
    """Row-bootstrap AP delta per station and size, seeds pooled."""
    return C.bootstrap_delta(_pairs(spark, root))


def block_bootstrap(spark: SparkSession, root: str) -> DataFrame:
    """24-hour block bootstrap of the four deltas per station and size, seeds pooled."""
    return C.block_bootstrap(_pairs(spark, root))


def benchmark_verdict(spark: SparkSession, root: str) -> DataFrame:
    """Gain / threshold-or-capacity / no-clear-gain label per station and train size."""
    boot = block_bootstrap(spark, root)
    wins = seed_wins(spark, root)
    j = boot.join(wins, ["station", "train_size"], "left")
    return j.select(
        "station", "train_size", "delta_ap_mean", "delta_ap_ci_low", "delta_f2_mean", "majority",
        C.benchmark_verdict_expr(F.col("delta_ap_mean"), F.col("delta_ap_ci_low"), F.col("delta_f2_mean"),
                                 F.coalesce("majority", F.lit(False))).alias("verdict"),
    )


def pairwise_summary(spark: SparkSession, root: str, challenger: str = CHALLENGER,
                     baselines=PAIRWISE_BASELINES, replicates: int = 1000, block: int = 24) -> DataFrame:
    """Per challenger, baseline and train size: pooled block bootstrap, seed majority, verdict.

    Stations and seeds are pooled; rows are ordered by station, seed and hour so
    blocks stay inside one contiguous test period wherever possible.
    """
    preds = read_table(spark, root, "predictions")
    out = None
    for base in baselines:
        pairs = C.pair_runs(preds, challenger, base).withColumn("baseline", F.lit(base))
        out = pairs if out is None else out.unionByName(pairs)
    group = ["baseline", "train_size"]
    boot = C.block_bootstrap(out, group, ["station", "seed", "timestamp"], block, replicates, 42)
    per_seed = C.paired_deltas(out, ["baseline", "train_size", "station", "seed"])
    wins = C.seed_wins(per_seed, group).join(
        per_seed.groupBy(*group).agg(F.avg("delta_ap").alias("seed_delta_ap_mean")), group
    )
    j = boot.join(wins, group, "left")
    return j.select(
        F.lit(challenger).alias("challenger"),
        "baseline",
        "train_size",
        "replicates",
        "effective_replicates",
        *[c for c in boot.columns if c.startswith("delta_")],
        "seed_delta_ap_mean",
        "wins",
        "losses",
        "ties",
        F.coalesce("majority", F.lit(False)).alias("majority"),
        C.benchmark_verdict_expr(F.col("delta_ap_mean"), F.col("delta_ap_ci_low"), F.col("delta_f2_mean"),
                                 F.coalesce("majority", F.lit(False))).alias("verdict"),
        C.interval_label(F.col("delta_ap_ci_low"), F.col("delta_ap_ci_high")).alias("direction"),
    )
