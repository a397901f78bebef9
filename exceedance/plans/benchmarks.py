"""End-to-end model comparisons: grid search, model comparison, learning curves,
the multi-task band benchmark and the two-stage benchmark.

All model settings of a job are fitted together (the setting is a grouping key),
evaluation is grouped aggregates over score tables, and selection is a window
rank, so a job's Spark work grows with its rows and groups, not with a loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exceedance.operators import candidates as CD
from exceedance.operators import compare as C
from exceedance.operators import kernels as K
from exceedance.operators import metrics as MT
from exceedance.operators import models as M
from exceedance.operators import selection as SL
from exceedance.operators import transforms as X
from exceedance.plans import representations, samples, stations
from exceedance.session import checkpoint_root
from exceedance.tables import read_table

GROUP = M.GROUP
Cand = CD.Candidate
CLASS_WEIGHTS = ("balanced", "none")
C_GRID = (0.1, 1.0, 10.0)
GAMMA_GRID = ("scale", "0.1", "1.0")

SEARCH_GRID = (
    [Cand("logistic", "logistic", "raw", c, w) for c in C_GRID for w in CLASS_WEIGHTS]
    + [Cand("svm_linear", "hinge", "raw", c, w) for c in C_GRID for w in CLASS_WEIGHTS]
    + [Cand("svm_rbf", "hinge", "rbf", c, w, g) for c in C_GRID for w in CLASS_WEIGHTS for g in GAMMA_GRID]
)
COMPARE_GRID = [
    Cand("prior", "prior"),
    Cand("logistic", "logistic"),
    Cand("svm_linear", "hinge"),
    Cand("svm_rbf", "hinge", "rbf"),
    Cand("svm_poly", "hinge", "poly"),
    Cand("knn", "knn"),
    Cand("fidelity_z_r1", "hinge", "phi:z:1:linear"),
    Cand("fidelity_zz_r2", "hinge", "phi:zz:2:linear"),
]


def _encoded(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    s = read_table(spark, root, "encoded_samples")
    return (s.filter(F.col("partition") == "train"), s.filter(F.col("partition") == "validation"),
            s.filter(F.col("partition") == "test"))


def _with_grid(df: DataFrame, grid: list[Cand]) -> DataFrame:
    return df.join(F.broadcast(CD.grid_frame(df.sparkSession, grid)), ["cand", "model"])


# ---------------------------------------------------------------- grid search

def grid_search(spark: SparkSession, root: str, grid: list[Cand] = SEARCH_GRID) -> DataFrame:
    """Every grid entry's validation AP and recall at its F2 threshold; rank 1 is the selection per model."""
    train, val, _ = _encoded(spark, root)
    run = [*GROUP, "model", "cand"]
    ev = CD.evaluate(CD.fit_grid(train, val, GROUP, grid), run)
    ranked = CD.select_best(ev, [*GROUP, "model"])
    return _with_grid(ranked, grid).select(
        *GROUP, "model", "cand", "c", "class_weight", "gamma", F.col("ap").alias("val_ap"),
        F.col("recall_at_f2").alias("val_recall_at_f2"), "threshold", "rank", (F.col("rank") == 1).alias("selected"))


# ---------------------------------------------------------------- model comparison

def compare_models(spark: SparkSession, root: str, grid: list[Cand] = COMPARE_GRID) -> DataFrame:
    """Classical models and fidelity-kernel variants at default settings, ranked by test AP per group.

    F2 is taken on test at the threshold chosen on validation.
    """
    train, val, test = _encoded(spark, root)
    run = [*GROUP, "model", "cand"]
    scores = CD.fit_grid(train, val.unionByName(test), GROUP, grid).checkpoint(eager=True)
    tested = scores.filter("partition = 'test'")
    ev = MT.ranking_metrics(MT.score_table(tested, run, "score", "target"), run).join(
        CD.f2_at_validated_threshold(scores, run), run, "left")
    w = F.row_number().over(Window.partitionBy(*GROUP).orderBy(
        F.desc_nulls_last("ap"), F.asc("cand")))
    return ev.withColumn("rank", w).select(*GROUP, "model", "ap", "auroc", "f2", "rank")


# ---------------------------------------------------------------- learning curve

def cv_learning_curve(spark: SparkSession, root: str, fractions=(0.1, 0.325, 0.55, 0.775, 1.0), folds: int = 3) -> DataFrame:
    """Train and held-out AP of balanced logistic regression at five train sizes over stratified folds."""
    train, _, _ = _encoded(spark, root)
    folded = M.stratified_folds(train, GROUP, "position", "target", folds)
    grid = F.explode(F.sequence(F.lit(0), F.lit(folds - 1))).alias("fold")
    pool = folded.withColumnRenamed("fold", "_own").select("*", grid).filter(F.col("fold") != F.col("_own"))
    fk = [*GROUP, "fold"]
    pool = pool.withColumn("_r", F.row_number().over(Window.partitionBy(*fk).orderBy("position")) - 1).withColumn(
        "_n", F.count(F.lit(1)).over(Window.partitionBy(*fk)))
    sizes = F.explode(F.array(*[F.lit(f) for f in fractions])).alias("fraction")
    sub = pool.select("*", sizes).withColumn("train_rows", F.floor(F.col("fraction") * F.col("_n")).cast("int"))
    sub = sub.filter(F.col("_r") < F.col("train_rows"))
    sk = [*fk, "fraction"]
    params = M.fit_linear(M.training_rows(sub, sk, "x"), sk, "logistic")
    sizes_tab = sub.groupBy(*sk).agg(F.first("train_rows").alias("train_rows"))
    fit_scores = sub.join(params, sk).withColumn("score", M.linear_score(F.col("x"), F.col("theta")))
    held = folded.select("*", F.explode(F.array(*[F.lit(f) for f in fractions])).alias("fraction"))
    held_scores = held.join(params, sk).withColumn("score", M.linear_score(F.col("x"), F.col("theta")))
    tr_ap = MT.average_precision(fit_scores, sk, "score", "target").withColumnRenamed("ap", "train_ap")
    te_ap = MT.average_precision(held_scores, sk, "score", "target").withColumnRenamed("ap", "test_ap")
    per_fold = tr_ap.join(te_ap, sk).join(sizes_tab, sk)
    return per_fold.groupBy(*GROUP, "fraction").agg(
        F.avg("train_rows").alias("train_rows"),
        F.avg("train_ap").alias("train_ap_mean"), F.stddev_pop("train_ap").alias("train_ap_std"),
        F.avg("test_ap").alias("test_ap_mean"), F.stddev_pop("test_ap").alias("test_ap_std"),
        F.count(F.lit(1)).alias("folds"),
    )


# ---------------------------------------------------------------- band tasks

MULTI_GRID = [Cand("prior", "prior"), Cand("logistic", "logistic"), Cand("svm_linear", "hinge"),
              Cand("svm_rbf", "hinge", "rbf"), Cand("knn", "knn")]


def multi_task_benchmark(spark: SparkSession, root: str, seeds=(42, 7, 13), train_size: int = 200) -> DataFrame:
    """Tasks x seeds x models on the standardised rolling statistics: per-run AP on all test rows with summaries,
    the winner per task and a signed-rank test of the winner against logistic regression."""
    from exceedance.operators import sampling as SA

    labels = stations.band_targets(spark, root).select("station_id", "ts", "partition", "task", "label")
    feats = representations.standardize(spark, root).select("station_id", "ts", F.col("z").alias("x"))
    checkpoint_root(spark)
    rows = labels.join(feats, ["station_id", "ts"]).withColumnRenamed("label", "target").checkpoint(eager=True)
    keys = ["station_id", "task", "seed"]
    runs = F.explode(F.array(*[F.lit(s) for s in seeds])).alias("seed")
    tr = rows.filter(F.col("partition") == "train").select("*", runs)
    tr = SA.stratified_sample(tr, keys, train_size, F.col("seed"), "target", ["station_id", "task", "ts"], "task_train")
    te = rows.filter(F.col("partition") == "test")
    te = te.select("*", runs).withColumn("sample_id", F.xxhash64("station_id", "task", "ts"))
    tr = tr.withColumn("sample_id", F.xxhash64("station_id", "task", "ts"))
    scores = CD.fit_grid(tr, te, keys, MULTI_GRID, "target", ["ts"])
    run = [*keys, "model", "cand"]
    per_run = MT.ranking_metrics(MT.score_table(scores, run, "score", "target"), run).select(*keys, "model", "ap").checkpoint(eager=True)
    summary = per_run.groupBy("task", "model").agg(
        F.avg("ap").alias("ap_mean"), F.stddev_samp("ap").alias("ap_std"), F.count(F.lit(1)).alias("runs"))
    winners = summary.withColumn("_r", F.row_number().over(Window.partitionBy("task").orderBy(F.desc_nulls_last("ap_mean"), "model")))
    winners = winners.filter("_r = 1").select("task", F.col("model").alias("winner"))
    a = per_run.join(winners, "task").filter(F.col("model") == F.col("winner")).select(*keys, "winner", F.col("ap").alias("ap_a"))
    b = per_run.filter(F.col("model") == "logistic").select(*keys, F.col("ap").alias("ap_b"))
    deltas = a.join(b, keys).withColumn("delta_ap", F.col("ap_a") - F.col("ap_b"))
    test = C.wilcoxon(deltas, ["task", "winner"], "delta_ap")
    return summary.join(winners, "task").join(test, ["task", "winner"], "left").withColumn(
        "is_winner", F.col("model") == F.col("winner"))


# ---------------------------------------------------------------- two-stage benchmark

FAMILY = {"logistic": ("logistic", "raw"), "svm_linear": ("hinge", "raw"), "svm_rbf": ("hinge", "rbf"), "fidelity": ("hinge", "phi")}
VIEWS = ["full", "pca", "angular", "quantile_angles"]


def model_inputs() -> F.Column:
    """The view that a model's settings name: all statistics, or the first 2 or 4 components.

    Kernel models take the components as angles, scaled by range or by quantiles.
    """
    group, scaler = F.col("feature_group"), F.coalesce("angular_scaler", F.lit("minmax_pi"))
    angles = F.when(scaler == "minmax_pi", F.col("angular")).when(scaler == "quantile_pi", F.col("quantile_angles")).otherwise(
        F.raise_error(F.concat(F.lit("unknown angular scaler "), scaler)))
    parts = F.when(F.col("model_family") == "fidelity", angles).otherwise(F.col("pca"))
    return F.when(group == "full", F.col("full")).when(group == "pca2", F.slice(parts, 1, 2)).when(group == "pca4", parts)


def input_views(rows: DataFrame) -> DataFrame:
    """All inputs of the benchmark's models for the same rows, fitted on train rows."""
    views = representations.paired_views(rows, k=4)
    names = [f"_c{i}" for i in range(4)]
    return X.quantile_scale(X.array_to_columns(views, "pca", names), representations.KEY, names, "quantile_angles").drop(*names)


def kernel_vectors(rows: DataFrame, models: DataFrame) -> DataFrame:
    """``phi`` of every row under each kernel model of its station: station_id, ts, model_id, phi.

    Settings that a model lacks are those of the kernel jobs: the ZZ map, two repetitions,
    neighbour pairs. One pass runs per distinct setting, of which there are a handful.
    """
    spark = rows.sparkSession
    setting = [F.coalesce("feature_map", F.lit("zz")).alias("_map"), F.coalesce(F.col("reps").cast("int"), F.lit(2)).alias("_reps"),
               F.coalesce("entanglement", F.lit("linear")).alias("_pairs")]
    kernel = models.filter(F.col("model_family") == "fidelity").select("*", *setting)
    out = spark.createDataFrame([], "station_id bigint, ts timestamp_ntz, model_id string, phi array<double>")
    for s in kernel.select("_map", "_reps", "_pairs").distinct().collect():
        same = kernel.filter((F.col("_map") == s[0]) & (F.col("_reps") == s[1]) & (F.col("_pairs") == s[2]))
        inputs = rows.join(same, "station_id").select("station_id", "ts", "model_id", model_inputs().alias("_x"))
        out = out.unionByName(K.fidelity_features(inputs, "_x", *s).drop("_x"))
    return out


def two_stage_benchmark(spark: SparkSession, root: str, replicates: int = 1000) -> DataFrame:
    """Frozen validation settings refitted per station, seed and train size, scored on the fixed test set,
    each model, classical or kernel, compared with the prior and logistic baselines by a block bootstrap of AP."""
    frozen = SL.freeze_selection(read_table(spark, root, "selection_runs"))
    checkpoint_root(spark)
    # the feature pipeline is a deep plan; cutting it once keeps every later fit's plan small
    views = input_views(representations._rows(spark, root)).select("station_id", "ts", *VIEWS).checkpoint(eager=True)
    settled = frozen.filter(F.col("model_family").isin(*FAMILY)).select(
        F.col("study").alias("station"), "model_id", "model_family", "feature_group", "c", "class_weight", "threshold",
        F.col("gamma").try_cast("double").alias("frozen_gamma"), "angular_scaler", "feature_map", "reps", "entanglement")
    st = read_table(spark, root, "stations").select("station_id", "station")
    fam = settled.join(st, "station").checkpoint(eager=True)
    x = model_inputs()
    labelled = samples._labelled(spark, root).checkpoint(eager=True)
    train = samples.draw_train_samples(labelled).join(views, ["station_id", "ts"])
    test = samples.draw_fixed_eval_sets(labelled).filter("partition = 'test'").join(views, ["station_id", "ts"])
    train, test = train.checkpoint(eager=True), test.checkpoint(eager=True)
    keys = ["station_id", "seed", "train_size", "model_id"]
    if fam.isEmpty():
        return spark.createDataFrame([], "station_id bigint, train_size int, model_id string, ap_mean double, ap_std double")
    # an hour drawn for several seeds and sizes has one vector per model
    drawn = train.select("station_id", "ts", *VIEWS).unionByName(test.select("station_id", "ts", *VIEWS)).dropDuplicates(["station_id", "ts"])
    phi = kernel_vectors(drawn, fam).checkpoint(eager=True)
    fitted_on = F.when(F.col("model_family") == "svm_rbf", M.rbf_features(x, F.col("gamma"))).when(
        F.col("model_family") == "fidelity", F.col("phi")).otherwise(x)
    out = []
    for kind in ("logistic", "hinge"):
        sel = fam.filter(F.col("model_family").isin(*[f for f, v in FAMILY.items() if v[0] == kind]))
        tr = train.join(sel, "station_id").withColumn("_raw", x)
        # a frozen number holds for every refit; 'scale' follows the rows fitted on
        gamma = M.gamma_scale(tr, keys, "_raw").join(sel.select("station_id", "model_id", "frozen_gamma"), ["station_id", "model_id"]).select(
            *keys, F.coalesce("frozen_gamma", "gamma").alias("gamma"))
        tr = tr.join(gamma, keys).join(phi, ["station_id", "ts", "model_id"], "left").withColumn("_f", fitted_on)
        cw = M.class_counts(tr, keys, "target").join(sel.select("station_id", "model_id", "class_weight", "c"),
                                                        ["station_id", "model_id"])
        n = F.sum("rows").over(Window.partitionBy(*keys))
        cw = cw.withColumn("_s", F.col("c") * F.when(F.coalesce("class_weight", F.lit("none")) == "balanced",
                                                     n / (2.0 * F.col("rows"))).otherwise(F.lit(1.0)))
        two = tr.groupBy(*keys).agg(F.count_distinct("target").alias("_k")).filter("_k = 2").select(*keys)
        rows = tr.join(two, keys, "left_semi").join(cw.select(*keys, "target", "_s"), [*keys, "target"]).select(
            *keys, F.col("_f").alias("_x"), F.when(F.col("target") == 1, 1.0).otherwise(-1.0).alias("_y"), "_s")
        params = M.fit_linear(rows, keys, kind)
        runs = train.select("station_id", "seed", "train_size").distinct()
        ev = test.join(runs, "station_id").join(sel, "station_id").join(gamma, keys).join(
            phi, ["station_id", "ts", "model_id"], "left").withColumn("_f", fitted_on)
        scored = ev.join(params, keys).withColumn("score", M.linear_score(F.col("_f"), F.col("theta")))
        if kind == "logistic":
            scored = scored.withColumn("score", 1.0 / (1.0 + F.exp(-F.col("score"))))
        out.append(scored.select(*keys, "ts", "target", "score", "threshold"))
    scores = out[0] if len(out) == 1 else out[0].unionByName(out[1])
    prior = train.groupBy("station_id", "seed", "train_size").agg(F.avg(F.col("target").cast("double")).alias("score"))
    prior_rows = test.join(prior, "station_id").select("station_id", "seed", "train_size", F.lit("prior").alias("model_id"),
                                                       "ts", "target", "score", F.lit(0.5).alias("threshold"))
    scores = scores.unionByName(prior_rows).withColumn("pred", (F.col("score") >= F.col("threshold")).cast("int"))
    scores = scores.checkpoint(eager=True)
    per_run = MT.binary_metrics(scores.withColumnRenamed("target", "y_true").withColumnRenamed("pred", "y_pred"), keys)
    summary = per_run.groupBy("station_id", "train_size", "model_id").agg(
        F.avg("ap").alias("ap_mean"), F.stddev_samp("ap").alias("ap_std"), F.avg("f2").alias("f2_mean"),
        F.count_distinct("seed").alias("seeds"))
    base_ids = ["prior", "logistic_full"]
    a = scores.select("station_id", "seed", "train_size", "model_id", "ts", F.col("target").alias("y_true"),
                      F.col("score").alias("score_a"), F.col("pred").alias("pred_a"))
    b = scores.filter(F.col("model_id").isin(*base_ids)).select(
        "station_id", "seed", "train_size", F.col("model_id").alias("baseline"), "ts", F.col("score").alias("score_b"),
        F.col("pred").alias("pred_b"))
    pairs = a.join(b, ["station_id", "seed", "train_size", "ts"]).filter(F.col("model_id") != F.col("baseline"))
    pairs = pairs.checkpoint(eager=True)
    group = ["station_id", "train_size", "model_id", "baseline"]
    boot = C.block_bootstrap(pairs, group, ["seed", "ts"], 24, replicates, 42)
    per_seed = C.paired_deltas(pairs, [*group, "seed"])
    wins = C.seed_wins(per_seed, group)
    comp = boot.join(wins, group, "left").withColumn(
        "verdict", C.benchmark_verdict_expr(F.col("delta_ap_mean"), F.col("delta_ap_ci_low"), F.col("delta_f2_mean"),
                                            F.coalesce("majority", F.lit(False))))
    comp = comp.withColumn("label", C.interval_label(F.col("delta_ap_ci_low"), F.col("delta_ap_ci_high")))
    return summary.join(comp.select(*group, "delta_ap_mean", "delta_ap_ci_low", "delta_ap_ci_high", "majority", "verdict", "label"),
                        ["station_id", "train_size", "model_id"], "left")
