"""Evaluation metrics per run, computed as grouped aggregates.

Ranking metrics share one *score table*: rows are first grouped by (run, score)
into positives ``p`` and negatives ``q`` (optionally weighted), and only then
ranked by descending score to get running counts ``tp`` and ``fp``. Grouping
first handles ties exactly and means the window sorts distinct scores, not rows;
scores are rounded, so a run has far fewer distinct scores than rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exceedance.functions.columns import fbeta, safe_div, sigmoid, zero_div

RUN = ["station", "model", "seed", "train_size"]
PRED_KEY = ["station", "timestamp", "model", "seed", "train_size"]
MARGIN_PREFIXES = ("svm", "fidelity")
CUTOFFS = [k / 20.0 for k in range(1, 20)]


def distinct_predictions(preds: DataFrame) -> DataFrame:
    """Prediction rows with exact repeats removed (equal keys are copies)."""
    return preds.dropDuplicates(PRED_KEY)


def _w(weight: str | None) -> Column:
    return F.lit(1.0) if weight is None else F.col(weight).cast("double")


def confusion(rows: DataFrame, run: list[str], label: str = "y_true", pred: str = "y_pred", weight: str | None = None) -> DataFrame:
    """tn, fp, fn, tp per run (weighted sums when ``weight`` is given)."""
    w = _w(weight)
    y, p = F.col(label), F.col(pred)

    def cnt(cond: Column) -> Column:
        if weight is None:
            return F.count_if(cond)
        return F.coalesce(F.sum(F.when(cond, w)), F.lit(0.0))

    return rows.groupBy(*run).agg(
        cnt((y == 0) & (p == 0)).alias("tn"),
        cnt((y == 0) & (p == 1)).alias("fp"),
        cnt((y == 1) & (p == 0)).alias("fn"),
        cnt((y == 1) & (p == 1)).alias("tp"),
    )


def threshold_metrics(conf: DataFrame) -> DataFrame:
    """Precision, recall, F1, F2, MCC, accuracy, balanced accuracy and the two rates."""
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    pos = tp + fn
    neg = tn + fp
    mcc_den = F.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
    spec = safe_div(tn, neg)
    rec = safe_div(tp, pos)
    bal = (
        F.when((pos > 0) & (neg > 0), (rec + spec) / 2.0)
        .when(pos > 0, rec)
        .when(neg > 0, spec)
    )
    return conf.select(
        "*",
        zero_div(tp, tp + fp).alias("precision"),
        zero_div(tp, pos).alias("recall"),
        fbeta(tp, fp, fn, 1.0).alias("f1"),
        fbeta(tp, fp, fn, 2.0).alias("f2"),
        F.when(mcc_den > 0, (tp * tn - fp * fn) / mcc_den).otherwise(F.lit(0.0)).alias("mcc"),
        safe_div(tp + tn, n).alias("accuracy"),
        bal.alias("balanced_accuracy"),
        safe_div(fp, n).alias("false_alert_rate"),
        safe_div(fn, pos).alias("miss_rate"),
    )


def score_table(rows: DataFrame, run: list[str], score: str = "score", label: str = "y_true", weight: str | None = None) -> DataFrame:
    """Per run and distinct score: p, q at the score and running tp, fp at or above it; run totals n_pos, n_neg."""
    w = _w(weight)
    grouped = rows.groupBy(*run, F.col(score).alias("score")).agg(
        F.sum(F.when(F.col(label) == 1, w).otherwise(F.lit(0.0))).alias("p"),
        F.sum(F.when(F.col(label) == 0, w).otherwise(F.lit(0.0))).alias("q"),
    )
    down = Window.partitionBy(*run).orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*run)
    return grouped.select(
        *run,
        "score",
        "p",
        "q",
        F.sum("p").over(down).alias("tp"),
        F.sum("q").over(down).alias("fp"),
        F.sum("p").over(whole).alias("n_pos"),
        F.sum("q").over(whole).alias("n_neg"),
    )


def ranking_metrics(table: DataFrame, run: list[str]) -> DataFrame:
    """Average precision (step sum) and ROC area (ties worth half) per run."""
    ap_term = F.col("p") / F.col("n_pos") * (F.col("tp") / (F.col("tp") + F.col("fp")))
    auc_term = F.col("q") * (F.col("tp") - F.col("p") / 2.0)
    out = table.groupBy(*run).agg(
        F.first("n_pos").alias("_P"),
        F.first("n_neg").alias("_N"),
        F.sum(F.when(F.col("n_pos") > 0, ap_term)).alias("_ap"),
        F.sum(auc_term).alias("_auc"),
    )
    return out.select(
        *run,
        F.when(F.col("_P") > 0, F.coalesce("_ap", F.lit(0.0))).alias("ap"),
        F.when((F.col("_P") > 0) & (F.col("_N") > 0), F.col("_auc") / (F.col("_P") * F.col("_N"))).alias("auroc"),
    )


def average_precision(rows: DataFrame, run: list[str], score: str = "score", label: str = "y_true", weight: str | None = None) -> DataFrame:
    return ranking_metrics(score_table(rows, run, score, label, weight), run).select(*run, "ap")


def binary_metrics(rows: DataFrame, run: list[str] = RUN, score: str = "score", label: str = "y_true", pred: str = "y_pred") -> DataFrame:
    """All threshold and ranking metrics per run."""
    thr = threshold_metrics(confusion(rows, run, label, pred))
    rank = ranking_metrics(score_table(rows, run, score, label), run)
    return thr.join(rank, run, "left").select(
        *run, "tp", "fp", "fn", "tn", "precision", "recall", "f1", "f2", "mcc", "accuracy",
        "balanced_accuracy", "false_alert_rate", "miss_rate", "ap", "auroc",
    )


def pr_curve(rows: DataFrame, run: list[str] = RUN) -> DataFrame:
    t = score_table(rows, run)
    return t.select(
        *run,
        "score",
        F.col("tp").cast("bigint").alias("tp"),
        F.col("fp").cast("bigint").alias("fp"),
        safe_div(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        safe_div(F.col("tp"), F.col("n_pos")).alias("recall"),
    )


def roc_curve(rows: DataFrame, run: list[str] = RUN) -> DataFrame:
    t = score_table(rows, run)
    return t.select(*run, "score", safe_div(F.col("fp"), F.col("n_neg")).alias("fpr"), safe_div(F.col("tp"), F.col("n_pos")).alias("tpr"))


def best_threshold(rows: DataFrame, run: list[str] = RUN, beta: float = 2.0, score: str = "score", label: str = "y_true") -> DataFrame:
    """The observed score maximising F-beta as an alert threshold; lowest score on ties."""
    t = score_table(rows, run, score, label)
    fn = F.col("n_pos") - F.col("tp")
    cand = t.select(
        *run,
        "score",
        fbeta(F.col("tp"), F.col("fp"), fn, beta).alias("fb"),
        zero_div(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        zero_div(F.col("tp"), F.col("n_pos")).alias("recall"),
    )
    best = cand.groupBy(*run).agg(
        F.max(F.struct(F.col("fb"), (-F.col("score")).alias("neg"), "precision", "recall")).alias("_b"),
        F.count(F.lit(1)).alias("candidates"),
    )
    return best.select(
        *run,
        (-F.col("_b.neg")).alias("threshold"),
        F.col("_b.fb").alias("f2" if beta == 2.0 else "fbeta"),
        F.col("_b.precision").alias("precision"),
        F.col("_b.recall").alias("recall"),
        "candidates",
    )


def probability(score: Column, model: Column) -> Column:
    """Margins of svm / fidelity models through a sigmoid; probabilities unchanged."""
    is_margin = None
    for pfx in MARGIN_PREFIXES:
        c = model.startswith(pfx)
        is_margin = c if is_margin is None else (is_margin | c)
    return F.when(is_margin, sigmoid(score)).otherwise(score)


def threshold_sweep(rows: DataFrame, run: list[str] = RUN) -> DataFrame:
    """Precision, recall and F1 at cut-offs 0.05 ... 0.95, in one pass of conditional counts."""
    prob = probability(F.col("score"), F.col("model"))
    y = F.col("y_true")
    aggs = []
    for k, t in enumerate(CUTOFFS):
        aggs.append(F.count_if((prob >= F.lit(t)) & (y == 1)).alias(f"tp{k}"))
        aggs.append(F.count_if((prob >= F.lit(t)) & (y == 0)).alias(f"fp{k}"))
    aggs.append(F.count_if(y == 1).alias("_P"))
    wide = rows.groupBy(*run).agg(*aggs)
    items = F.array(
        *[F.struct(F.lit(t).alias("cutoff"), F.col(f"tp{k}").alias("tp"), F.col(f"fp{k}").alias("fp")) for k, t in enumerate(CUTOFFS)]
    )
    long = wide.select(*run, "_P", F.explode(items).alias("_c")).select(*run, "_P", "_c.*")
    tp, fp = F.col("tp").cast("double"), F.col("fp").cast("double")
    fn = F.col("_P").cast("double") - tp
    return long.select(
        *run,
        "cutoff",
        zero_div(tp, tp + fp).alias("precision"),
        zero_div(tp, tp + fn).alias("recall"),
        fbeta(tp, fp, fn, 1.0).alias("f1"),
    )


def apply_threshold(rows: DataFrame) -> DataFrame:
    alert = F.when(F.col("score").isNull() | F.col("threshold").isNull(), F.lit(None).cast("int")).otherwise(
        (F.col("score") >= F.col("threshold")).cast("int")
    )
    return rows.select(*PRED_KEY, "score", "threshold", alert.alias("alert"), "y_pred").select(
        "station", "timestamp", "model", "seed", "train_size", "score", "threshold", "alert",
        (F.col("alert") != F.col("y_pred")).alias("mismatch"),
    )


def seed_ensemble(rows: DataFrame) -> DataFrame:
    """Mean score across seeds per test row, cut at the threshold of the first seed in text order."""
    seed_text = F.col("seed").cast("string")
    out = rows.groupBy("station", "model", "train_size", "timestamp").agg(
        F.min_by("y_true", seed_text).alias("y_true"),
        F.avg("score").alias("score"),
        F.min_by("threshold", seed_text).alias("threshold"),
        F.count_distinct("seed").alias("seeds"),
    )
    return out.select(
        "station", "model", "train_size", "timestamp", "y_true", "score", "threshold",
        (F.col("score") >= F.col("threshold")).cast("int").alias("y_pred"), "seeds",
    )


SUMMARY_METRICS = ["ap", "f2", "recall", "false_alert_rate"]


def seed_summary(metrics: DataFrame, by: list[str] = ("station", "model", "train_size")) -> DataFrame:
    aggs = []
    for m in SUMMARY_METRICS:
        aggs += [F.avg(m).alias(f"{m}_mean"), F.stddev_samp(m).alias(f"{m}_std")]
    aggs.append(F.count_distinct("seed").alias("seeds"))
    return metrics.groupBy(*by).agg(*aggs)


def size_curve(metrics: DataFrame) -> DataFrame:
    """Mean and sample std of AP per model and train size, for models with two or more sizes."""
    agg = metrics.groupBy("model", "train_size").agg(
        F.avg("ap").alias("ap_mean"),
        F.coalesce(F.stddev_samp("ap"), F.lit(0.0)).alias("ap_std"),
        F.count(F.lit(1)).alias("runs"),
    )
    sizes = F.count(F.lit(1)).over(Window.partitionBy("model"))
    return agg.withColumn("_sizes", sizes).filter(F.col("_sizes") >= 2).drop("_sizes")


def leaderboard(summary: DataFrame, top_k: int = 6) -> DataFrame:
    """Models ranked by mean AP per station and size; ``top`` marks the best k at the largest size."""
    w = Window.partitionBy("station", "train_size").orderBy(F.desc_nulls_last("ap_mean"), F.asc("model"))
    largest = F.max("train_size").over(Window.partitionBy("station"))
    ranked = summary.select("station", "train_size", "model", "ap_mean", F.row_number().over(w).alias("rank"), largest.alias("_max"))
    return ranked.select(
        "station", "train_size", "model", "ap_mean", "rank",
        ((F.col("rank") <= top_k) & (F.col("train_size") == F.col("_max"))).alias("top"),
    )
