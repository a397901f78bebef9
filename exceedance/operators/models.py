"""Classifiers fitted per group on distributed rows.

A fit is a table of per-group parameters ``theta = (w, b)`` found by Newton's
method with a backtracking line search, where every step is a pair of grouped
sums over the rows:

* one pass adds, within each partition, the per-row gradient and Hessian of the
  loss (NumPy on Arrow batches) and emits one partial row per group present;
  a second stage adds those partials per group (at most one per partition, so
  a group of any size never meets in one task) and solves the small
  ``(d+1) x (d+1)`` Newton system;
* a second pass evaluates the objective at a ladder of step lengths the same way.

Only parameters leave the executors: groups small enough for one task (a
checked bound) are solved whole there, and for larger groups the per-group
parameter vectors return to the driver between steps, so the plan never grows
with the number of steps and a lost executor recomputes one step only.

Losses: logistic, and the hinge reached through Huber-smoothed hinges of
shrinking width (Chapelle, "Training a support vector machine in the primal",
2007); at the final width the optimum is the hinge optimum to about 1e-6.
Kernel machines become linear machines on explicit feature maps: exact cubic
monomials for the polynomial kernel, the exact fidelity vector, random Fourier
features for the RBF kernel (Rahimi and Recht, 2007) and whitened landmark
similarities (Nystrom) for a supplied similarity table.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from exceedance.functions.columns import seeded_uniform
from exceedance.session import checkpoint_root, ship_package
from exceedance.sources.store import stored

GROUP = ["study", "config_id", "seed"]
STEPS = [2.0 ** (k / 2.0) for k in range(-120, 9)]
HINGE_WIDTHS = (1.0, 1e-2, 1e-4, 1e-6)


# ---------------------------------------------------------------- weights and the prior

def class_counts(train: DataFrame, keys: list[str], label: str = "target") -> DataFrame:
    return train.groupBy(*keys, label).agg(F.count(F.lit(1)).alias("rows"))


def class_weights(train: DataFrame, keys: list[str], label: str = "target", mode: str | None = "balanced") -> DataFrame:
    """Per group and class present: its row count and weight n / (2 n_class), or 1 without a mode."""
    counts = class_counts(train, keys, label)
    n = F.sum("rows").over(Window.partitionBy(*keys))
    if mode == "balanced":
        weight = n.cast("double") / (F.lit(2.0) * F.col("rows").cast("double"))
    elif mode in (None, "none"):
        weight = F.lit(1.0)
    else:
        raise ValueError(f"unknown class weight mode {mode!r}")
    return counts.withColumn("weight", weight)


def prior_baseline(train: DataFrame, evals: DataFrame, keys: list[str], label: str = "target") -> DataFrame:
    """Score = train share of class 1; predict 1 when that share exceeds one half."""
    prior = train.groupBy(*keys).agg(F.avg(F.col(label).cast("double")).alias("score"))
    return evals.join(prior, keys).withColumn("y_pred", (F.col("score") > 0.5).cast("int"))


# ---------------------------------------------------------------- grouped Newton solver

def _loss(kind: str, m: np.ndarray, h: float | None):
    """Loss, first and second derivative in the signed margin ``m``."""
    if kind == "logistic":
        l = np.logaddexp(0.0, -m)
        p = 0.5 * (1.0 + np.tanh(0.5 * m))  # sigmoid(m), stable
        return l, -(1.0 - p), p * (1.0 - p)
    if kind == "hinge":
        band = (m < 1.0) & (m > 1.0 - h)
        flat = m <= 1.0 - h
        l = np.where(band, (1.0 - m) ** 2 / (2.0 * h), np.where(flat, 1.0 - m - h / 2.0, 0.0))
        d1 = np.where(band, -(1.0 - m) / h, np.where(flat, -1.0, 0.0))
        d2 = np.where(band, 1.0 / h, 0.0)
        return l, d1, d2
    raise ValueError(f"unknown loss {kind!r}")


def _matrix(col: pd.Series) -> np.ndarray:
    return np.vstack([np.asarray(v, dtype=float) for v in col.values])


def _partial_sums(keys: list[str], kind: str, c: float, h: float | None, with_hessian: bool):
    """mapInPandas body: per group in the partition, sum loss, gradient and Hessian (or step objectives)."""

    def run(batches):
        acc: dict[tuple, list] = {}
        for pdf in batches:
            if pdf.empty:
                continue
            for key, part in pdf.groupby(keys, sort=False, dropna=False):
                key = key if isinstance(key, tuple) else (key,)
                x = _matrix(part["_x"])
                xt = np.hstack([x, np.ones((len(x), 1))])
                theta = np.asarray(part["_theta"].iloc[0], dtype=float)
                y = part["_y"].to_numpy(dtype=float)
                s = part["_s"].to_numpy(dtype=float) * c
                if with_hessian:
                    l, d1, d2 = _loss(kind, y * (xt @ theta), h)
                    out = [float(np.sum(s * l)), xt.T @ (s * d1 * y), (xt * (s * d2)[:, None]).T @ xt]
                else:
                    direction = np.asarray(part["_dir"].iloc[0], dtype=float)
                    base, slope = y * (xt @ theta), y * (xt @ direction)
                    out = [np.array([np.sum(s * _loss(kind, base + t * slope, h)[1] * slope) for t in STEPS])]
                if key in acc:
                    acc[key] = [a + b for a, b in zip(acc[key], out)]
                else:
                    acc[key] = out
        rows = []
        for key, vals in acc.items():
            if with_hessian:
                rows.append((*key, vals[0], vals[1].tolist(), vals[2].ravel().tolist()))
            else:
                rows.append((*key, vals[0].tolist()))
        cols = [*keys, "_obj", "_g", "_h"] if with_hessian else [*keys, "_objs"]
        yield pd.DataFrame(rows, columns=cols)

    return run


def _newton_direction(keys: list[str], reg: float):
    """applyInPandas body: add partial sums of one group and solve for the Newton direction."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        theta = np.asarray(pdf["_theta"].iloc[0], dtype=float)
        p = len(theta)
        g = np.sum(_matrix(pdf["_g"]), axis=0)
        hess = np.sum(_matrix(pdf["_h"]), axis=0).reshape(p, p)
        ridge = np.full(p, reg)
        ridge[-1] = 0.0
        g = g + ridge * theta
        hess = hess + np.diag(ridge) + 1e-10 * np.eye(p)
        obj = float(pdf["_obj"].sum()) + 0.5 * reg * float(theta[:-1] @ theta[:-1])
        try:
            direction = -np.linalg.solve(hess, g)
        except np.linalg.LinAlgError:
            direction = -np.linalg.lstsq(hess, g, rcond=None)[0]
        out = {k: [pdf[k].iloc[0]] for k in keys}
        out.update({"_theta": [theta.tolist()], "_dir": [direction.tolist()], "_obj": [obj], "_dec": [float(g @ direction)]})
        return pd.DataFrame(out)

    return run


def _line_search(keys: list[str], reg: float):
    """applyInPandas body: the step where the directional derivative, summed over partitions, crosses zero.

    The objective is convex along the direction, so its derivative is increasing;
    it is known at 0 and at every ladder step, and the step is the root of its
    linear interpolation inside the first bracket that changes sign.
    """

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        theta = np.asarray(pdf["_theta"].iloc[0], dtype=float)
        direction = np.asarray(pdf["_dir"].iloc[0], dtype=float)
        ridge = np.full(len(theta), reg)
        ridge[-1] = 0.0
        loss_slopes = np.sum(_matrix(pdf["_objs"]), axis=0)
        ts = np.array([0.0, *STEPS])
        slopes = np.array([float(pdf["_dec"].iloc[0])] +
                          [ls + float((ridge * (theta + t * direction)) @ direction) for t, ls in zip(STEPS, loss_slopes)])
        chosen = 0.0
        if slopes[0] < 0:
            up = np.nonzero(slopes >= 0)[0]
            if len(up) == 0:
                chosen = float(ts[-1])
            else:
                i = int(up[0])
                a, b, fa, fb = ts[i - 1], ts[i], slopes[i - 1], slopes[i]
                chosen = float(a + (b - a) * (-fa) / (fb - fa)) if fb != fa else float(a)
        new = theta + chosen * direction
        scale = max(1.0, float(np.max(np.abs(theta))))
        out = {k: [pdf[k].iloc[0]] for k in keys}
        out.update({"_theta": [new.tolist()], "_step": [float(np.max(np.abs(chosen * direction))) / scale]})
        return pd.DataFrame(out)

    return run


def _key_fields(df: DataFrame, keys: list[str]) -> list[T.StructField]:
    return [df.schema[k] for k in keys]


def _exact_step(xt: np.ndarray, y: np.ndarray, sw: np.ndarray, ridge: np.ndarray, theta: np.ndarray,
                direction: np.ndarray, kind: str, h: float | None) -> float:
    """Minimiser of the convex objective along ``direction``, by bisection on its derivative."""
    base, slope = y * (xt @ theta), y * (xt @ direction)

    def deriv(t):
        return float(np.sum(sw * _loss(kind, base + t * slope, h)[1] * slope) + (ridge * (theta + t * direction)) @ direction)

    if deriv(0.0) >= 0:
        return 0.0
    hi = 1.0
    while deriv(hi) < 0 and hi < 1e6:
        hi *= 2.0
    lo = 0.0
    for _ in range(80):
        mid = 0.5 * (lo + hi)
        if deriv(mid) < 0:
            lo = mid
        else:
            hi = mid
    return 0.5 * (lo + hi)


def _newton_local(x: np.ndarray, y: np.ndarray, s: np.ndarray, kind: str, c: float, reg: float,
                  max_iter: int = 100, tol: float = 1e-12) -> np.ndarray:
    """Newton steps with an exact line search on one group's rows in memory."""
    xt = np.hstack([x, np.ones((len(x), 1))])
    p = xt.shape[1]
    ridge = np.full(p, reg)
    ridge[-1] = 0.0
    theta = np.zeros(p)
    sw = s * c
    widths = HINGE_WIDTHS if kind == "hinge" else (None,)
    for h in widths:
        for _ in range(max_iter):
            _, d1, d2 = _loss(kind, y * (xt @ theta), h)
            g = xt.T @ (sw * d1 * y) + ridge * theta
            hess = (xt * (sw * d2)[:, None]).T @ xt + np.diag(ridge) + 1e-12 * np.eye(p)
            try:
                direction = -np.linalg.solve(hess, g)
            except np.linalg.LinAlgError:
                direction = -np.linalg.lstsq(hess, g, rcond=None)[0]
            step = _exact_step(xt, y, sw, ridge, theta, direction, kind, h) * direction
            theta = theta + step
            if float(np.max(np.abs(step))) / max(1.0, float(np.max(np.abs(theta)))) < tol:
                break
    return theta


def logistic_fit(x: np.ndarray, positive: np.ndarray, start: np.ndarray, max_iter: int = 100) -> np.ndarray:
    """Balanced logistic regression (C = 1) on rows in memory, by Newton steps from ``start``; needs both classes."""
    xt, y = np.hstack([x, np.ones((len(x), 1))]), np.where(positive, 1.0, -1.0)
    s = len(y) / (2.0 * np.where(positive, positive.sum(), (~positive).sum()))
    ridge = np.append(np.ones(x.shape[1]), 0.0)
    value = lambda t: float(s @ _loss("logistic", y * (xt @ t), None)[0] + 0.5 * (ridge * t) @ t)
    theta, now = start, value(start)
    for _ in range(max_iter):
        _, d1, d2 = _loss("logistic", y * (xt @ theta), None)
        step = -np.linalg.solve((xt * (s * d2)[:, None]).T @ xt + np.diag(ridge) + 1e-12 * np.eye(len(theta)), xt.T @ (s * d1 * y) + ridge * theta)
        after = value(theta + step)
        while after > now + 1e-12 * abs(now) and np.abs(step).max() > 1e-14:
            step = step / 2
            after = value(theta + step)
        theta, now = theta + step, after
        if np.abs(step).max() < 1e-10 * max(1.0, np.abs(theta).max()):
            break
    return theta


def _fit_whole_groups(data: DataFrame, keys: list[str], kind: str, c: float, reg: float) -> DataFrame:
    key_fields = _key_fields(data, keys)
    schema = T.StructType(key_fields + [T.StructField("_theta", T.ArrayType(T.DoubleType()))])

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        theta = _newton_local(_matrix(pdf["_x"]), pdf["_y"].to_numpy(dtype=float), pdf["_s"].to_numpy(dtype=float),
                              kind, c, reg)
        out = {k: [pdf[k].iloc[0]] for k in keys}
        out["_theta"] = [theta.tolist()]
        return pd.DataFrame(out)

    return data.groupBy(*keys).applyInPandas(solve, schema)


def _fit_distributed(data: DataFrame, keys: list[str], kind: str, c: float, reg: float, max_iter: int,
                     tol: float) -> DataFrame:
    """Newton steps as grouped sums for groups too large for one task.

    Each step is two jobs: partial gradient and Hessian sums reduced to a Newton
    direction per group, then the objective ladder reduced to the accepted step.
    Only the parameter vectors (one per large group, at most d+1 values) return
    to the driver between steps; they go back out as a small table, so the plan
    never grows with the number of steps.
    """
    spark = data.sparkSession
    key_fields = _key_fields(data, keys)
    arr = T.ArrayType(T.DoubleType())
    partial_schema = T.StructType(key_fields + [T.StructField("_obj", T.DoubleType()), T.StructField("_g", arr),
                                                T.StructField("_h", arr)])
    objs_schema = T.StructType(key_fields + [T.StructField("_objs", arr)])
    dir_schema = T.StructType(key_fields + [T.StructField("_theta", arr), T.StructField("_dir", arr),
                                            T.StructField("_obj", T.DoubleType()), T.StructField("_dec", T.DoubleType())])
    step_schema = T.StructType(key_fields + [T.StructField("_theta", arr), T.StructField("_step", T.DoubleType())])
    params_schema = T.StructType(key_fields + [T.StructField("_theta", arr)])

    start = data.groupBy(*keys).agg(F.max(F.size("_x")).alias("_d")).select(
        *keys, F.array_repeat(F.lit(0.0), F.col("_d") + 1).alias("_theta"))
    params_pd = start.toPandas()
    widths = HINGE_WIDTHS if kind == "hinge" else (None,)
    for h in widths:
        for _ in range(max_iter):
            params = F.broadcast(spark.createDataFrame(params_pd, params_schema))
            partial = data.join(params, keys).mapInPandas(_partial_sums(keys, kind, c, h, True), partial_schema)
            direction_pd = partial.join(params, keys).groupBy(*keys).applyInPandas(
                _newton_direction(keys, reg), dir_schema).toPandas()
            direction = F.broadcast(spark.createDataFrame(direction_pd, dir_schema))
            objs = data.join(direction.select(*keys, "_theta", "_dir"), keys).mapInPandas(
                _partial_sums(keys, kind, c, h, False), objs_schema)
            stepped = objs.join(direction, keys).groupBy(*keys).applyInPandas(_line_search(keys, reg), step_schema).toPandas()
            params_pd = stepped[[*keys, "_theta"]]
            if stepped.empty or float(stepped["_step"].max()) < tol:
                break
    return spark.createDataFrame(params_pd, params_schema)


def fit_linear(rows: DataFrame, keys: list[str], kind: str = "logistic", c: float = 1.0, reg: float = 1.0,
               x: str = "_x", y: str = "_y", s: str = "_s", max_iter: int = 40, tol: float = 1e-9,
               max_rows_per_task: int = 250_000) -> DataFrame:
    """Per group, theta minimising 0.5 reg |w|^2 + c * sum s_i loss(y_i (w.x_i + b)).

    ``rows`` holds the group keys, a feature array ``x`` (equal length within a
    group), the sign ``y`` in {-1, +1} and a row weight ``s``. Returns keys and
    ``theta`` (w followed by b).

    Group sizes are counted first: a group with at most ``max_rows_per_task`` rows
    is solved whole inside one task, which needs one job for all such groups;
    larger groups use the distributed Newton steps, so no task ever holds more
    than the bound.
    """
    spark = rows.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    data = rows.select(*keys, F.col(x).alias("_x"), F.col(y).cast("double").alias("_y"), F.col(s).cast("double").alias("_s"))
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    sizes = data.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    small = sizes.filter(F.col("_rows") <= max_rows_per_task).select(*keys)
    large = sizes.filter(F.col("_rows") > max_rows_per_task).select(*keys)
    # parameters are small: write them to the shared checkpoint folder so the input can be released
    params = _fit_whole_groups(data.join(small, keys, "left_semi"), keys, kind, c, reg).checkpoint(eager=True)
    if not large.isEmpty():
        spread = _fit_distributed(data.join(large, keys, "left_semi"), keys, kind, c, reg, max_iter, tol)
        params = params.unionByName(spread).checkpoint(eager=True)
    data.unpersist()
    return params.withColumnRenamed("_theta", "theta")


def linear_score(x: Column, theta: Column) -> Column:
    """w.x + b for ``theta`` = (w, b)."""
    d = F.size(x)
    dotp = F.aggregate(F.zip_with(x, F.slice(theta, 1, d), lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)
    return dotp + F.element_at(theta, d + 1)


def training_rows(train: DataFrame, keys: list[str], features: str, label: str = "target", weights: str | None = "balanced") -> DataFrame:
    """Solver rows: keys, features, sign of the label and the class weight of the fit's own train rows."""
    w = class_weights(train, keys, label, weights).select(*keys, label, F.col("weight").alias("_s"))
    two = train.groupBy(*keys).agg(F.count_distinct(label).alias("_classes")).filter(F.col("_classes") == 2).drop("_classes")
    return (train.join(two, keys, "left_semi").join(w, [*keys, label])
            .select(*keys, F.col(features).alias("_x"), F.when(F.col(label) == 1, 1.0).otherwise(-1.0).alias("_y"), "_s"))


def fit_and_score(train: DataFrame, evals: DataFrame, keys: list[str], features: str, kind: str,
                  c: float = 1.0, label: str = "target", weights: str | None = "balanced", **fit) -> DataFrame:
    """Fit per group on ``train`` and add ``score`` (margin) to ``evals``; one-class groups drop out."""
    params = fit_linear(training_rows(train, keys, features, label, weights), keys, kind, c, **fit)
    return evals.join(params, keys).withColumn("score", linear_score(F.col(features), F.col("theta"))).drop("theta")


# ---------------------------------------------------------------- calibration

def stratified_folds(train: DataFrame, keys: list[str], order: str = "position", label: str = "target", folds: int = 3) -> DataFrame:
    """Per group and class, rows in ``order`` cut into ``folds`` contiguous runs (earlier runs not smaller)."""
    w = Window.partitionBy(*keys, label).orderBy(order)
    r = F.row_number().over(w) - 1
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys, label))
    base = F.floor(n / folds)
    extra = n % folds
    big = extra * (base + 1)
    fold = F.when(r < big, F.floor(r / (base + 1))).otherwise(extra + F.floor((r - big) / F.greatest(base, F.lit(1))))
    return train.withColumn("fold", fold.cast("int"))


def _platt_rows(held: DataFrame, keys: list[str], label: str) -> DataFrame:
    """Platt's soft targets as two weighted rows per held-out margin."""
    counts = held.groupBy(*keys).agg(F.count_if(F.col(label) == 1).alias("_np"), F.count_if(F.col(label) == 0).alias("_nn"))
    t = F.when(F.col(label) == 1, (F.col("_np") + 1.0) / (F.col("_np") + 2.0)).otherwise(1.0 / (F.col("_nn") + 2.0))
    soft = held.join(counts, keys).withColumn("_t", t).withColumn("_m", F.array(F.col("score")))
    pos = soft.select(*keys, "_m", F.lit(1.0).alias("_y"), F.col("_t").alias("_s"))
    neg = soft.select(*keys, "_m", F.lit(-1.0).alias("_y"), (1.0 - F.col("_t")).alias("_s"))
    return pos.unionByName(neg)


def _fold_grid(folds: int, name: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(folds - 1))).alias(name)


def calibrated_scores(train: DataFrame, evals: DataFrame, keys: list[str], ident: list[str], features: str,
                      kind: str = "hinge", c: float = 1.0, label: str = "target", weights: str | None = "balanced",
                      order: str = "position", folds: int = 3) -> DataFrame:
    """Sigmoid-calibrated probabilities averaged over stratified folds.

    For each fold, the model is fitted on the other folds, a Platt sigmoid is fitted
    on its margins of the held-out fold, and evaluation rows get that fold's
    calibrated probability; ``score`` is the mean over folds. Returns the keys,
    ``ident`` and ``score`` of every evaluation row of a group with two classes.
    """
    fk = [*keys, "fold"]
    folded = stratified_folds(train, keys, order, label, folds)
    fit_rows = folded.withColumnRenamed("fold", "_own").select("*", _fold_grid(folds, "fold"))
    fit_rows = fit_rows.filter(F.col("fold") != F.col("_own")).drop("_own")
    params = fit_linear(training_rows(fit_rows, fk, features, label, weights), fk, kind, c)
    held = folded.join(params, fk).withColumn("score", linear_score(F.col(features), F.col("theta")))
    platt = fit_linear(_platt_rows(held, fk, label), fk, "logistic", 1.0, reg=0.0, x="_m").withColumnRenamed("theta", "_ab")
    ev = evals.select(*keys, *ident, features, _fold_grid(folds, "fold"))
    scored = ev.join(params, fk).join(platt, fk).withColumn("_m", linear_score(F.col(features), F.col("theta")))
    prob = 1.0 / (1.0 + F.exp(-(F.col("_m") * F.col("_ab")[0] + F.col("_ab")[1])))
    return scored.withColumn("_p", prob).groupBy(*keys, *ident).agg(F.avg("_p").alias("score"))


# ---------------------------------------------------------------- feature maps

def gamma_scale(train: DataFrame, keys: list[str], x: str = "x") -> DataFrame:
    """gamma = 1 / (d * population variance of all train entries) per group ('scale')."""
    s1 = F.aggregate(F.col(x), F.lit(0.0), lambda a, v: a + v)
    s2 = F.aggregate(F.col(x), F.lit(0.0), lambda a, v: a + v * v)
    agg = train.groupBy(*keys).agg(F.sum(s1).alias("_s1"), F.sum(s2).alias("_s2"), F.sum(F.size(x)).alias("_n"),
                                   F.max(F.size(x)).alias("_d"))
    var = F.col("_s2") / F.col("_n") - (F.col("_s1") / F.col("_n")) ** 2
    gamma = F.when(var > 0, 1.0 / (F.col("_d") * var)).otherwise(F.lit(1.0))
    return agg.select(*keys, gamma.alias("gamma"))


def _monomials(d: int, degree: int) -> list[tuple[tuple[int, ...], float]]:
    out = []
    for combo in itertools.combinations_with_replacement(range(d), degree):
        counts = [combo.count(i) for i in range(d)]
        coef = math.factorial(degree) / math.prod(math.factorial(k) for k in counts)
        out.append((combo, math.sqrt(coef)))
    return out


def poly_features(x: Column, gamma: Column, degree: int = 3, max_dim: int = 4) -> Column:
    """phi with phi(x).phi(y) = (gamma x.y)^degree: scaled degree-``degree`` monomials."""
    scale = F.pow(gamma, degree / 2.0)
    expr = None
    for d in range(1, max_dim + 1):
        arr = F.array(*[F.lit(coef) * scale * math.prod([F.get(x, i) for i in combo]) for combo, coef in _monomials(d, degree)])
        expr = F.when(F.size(x) == d, arr) if expr is None else expr.when(F.size(x) == d, arr)
    return expr


def _fourier_table(n_features: int, max_dim: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    first, shift = rng.standard_normal((n_features, 4)), rng.uniform(0.0, 2.0 * math.pi, n_features)
    return np.hstack([first, rng.standard_normal((n_features, max_dim - 4))]), shift


def rbf_features(x: Column, gamma: Column, n_features: int = 256, max_dim: int = 8, seed: int = 20070101) -> Column:
    """Random Fourier features: phi(x).phi(y) ~ exp(-gamma |x - y|^2), from fixed seeded directions.

    Vectors of more than ``max_dim`` values fail the job.
    """
    too_wide = F.raise_error(F.lit(f"more than {max_dim} values")).cast("array<double>")
    omega, beta = _fourier_table(n_features, max_dim, seed)
    om = F.array(*[F.array(*[F.lit(float(v)) for v in row]) for row in omega])
    be = F.array(*[F.lit(float(v)) for v in beta])
    amp = math.sqrt(2.0 / n_features)
    proj = lambda j: F.aggregate(F.zip_with(x, F.slice(om[j], 1, F.size(x)), lambda a, b: a * b), F.lit(0.0),
                                 lambda acc, v: acc + v)
    phi = F.transform(F.sequence(F.lit(0), F.lit(n_features - 1)),
                      lambda j: F.lit(amp) * F.cos(F.sqrt(2.0 * gamma) * proj(j) + be[j]))
    return F.when(F.size(x) > max_dim, too_wide).otherwise(phi)


def landmark_whitening(landmark_pairs: DataFrame, keys: list[str]) -> DataFrame:
    """Per group, W = K_LL^{-1/2} (pseudo-inverse square root) from landmark-by-landmark similarities.

    ``landmark_pairs`` holds keys, landmark ranks ``a``, ``b`` (0-based) and ``k``;
    the landmark count per group is bounded by the caller.
    """
    ship_package(landmark_pairs.sparkSession)
    key_fields = _key_fields(landmark_pairs, keys)
    schema = T.StructType(key_fields + [T.StructField("whiten", T.ArrayType(T.ArrayType(T.DoubleType())))])

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        m = int(max(pdf["a"].max(), pdf["b"].max())) + 1
        kmat = np.zeros((m, m))
        kmat[pdf["a"].to_numpy(), pdf["b"].to_numpy()] = pdf["k"].to_numpy(dtype=float)
        kmat = 0.5 * (kmat + kmat.T)
        vals, vecs = np.linalg.eigh(kmat)
        keep = vals > 1e-10 * max(1.0, float(vals.max()))
        inv_sqrt = (vecs[:, keep] / np.sqrt(vals[keep])) @ vecs[:, keep].T
        out = {k: [pdf[k].iloc[0]] for k in keys}
        out["whiten"] = [[row.tolist() for row in inv_sqrt]]
        return pd.DataFrame(out)

    return landmark_pairs.groupBy(*keys).applyInPandas(solve, schema)


def whitened(vec: Column, whiten: Column) -> Column:
    """whiten . vec for a square matrix given as an array of rows."""
    return F.transform(whiten, lambda row: F.aggregate(F.zip_with(row, vec, lambda a, b: a * b), F.lit(0.0),
                                                      lambda acc, v: acc + v))


# ---------------------------------------------------------------- nearest neighbours

#: Values that the search grid covers; more would give each row more cells than they save.
GRID_DIMS = 4


def _cells(x: Column, lo: Column, width: Column) -> Column:
    return F.zip_with(F.zip_with(x, lo, lambda a, b: a - b), width, lambda a, w: F.floor(a / w).cast("int"))


def knn_scores(train: DataFrame, evals: DataFrame, keys: list[str], x: str = "x", label: str = "target",
               ident: str = "_eid", k: int = 5) -> DataFrame:
    """Inverse-distance-weighted vote of the k nearest train rows per evaluation row (exact).

    Train rows are hashed into a grid over their first ``GRID_DIMS`` values, whose cells
    hold about k rows on average; each evaluation row is compared only with the cells
    around its own, by the distance over all values. The answer is
    exact when the k-th candidate lies within one cell width, since every row outside
    the neighbourhood is at least that far. The few rows that fail the test (sparse
    regions, tiny groups) are compared with every train row of their group.
    """
    stats = train.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.least(F.max(F.size(x)), F.lit(GRID_DIMS)).alias("_d"),
        *[F.min(F.get(F.col(x), i)).alias(f"_lo{i}") for i in range(GRID_DIMS)],
        *[F.max(F.get(F.col(x), i)).alias(f"_hi{i}") for i in range(GRID_DIMS)],
    )
    per_dim = F.greatest(F.lit(1.0), F.floor(F.pow(F.col("_n") / float(k), 1.0 / F.col("_d"))))
    lo = F.slice(F.array(*[F.col(f"_lo{i}") for i in range(GRID_DIMS)]), 1, F.col("_d"))
    span = F.slice(F.array(*[F.col(f"_hi{i}") - F.col(f"_lo{i}") for i in range(GRID_DIMS)]), 1, F.col("_d"))
    # Stored, so that Spark knows how small it is and brings it to the rows, not the rows to it.
    grid = stored(stats.select(*keys, lo.alias("_lo"), F.transform(span, lambda s: F.when(s > 0, s).otherwise(1.0) / per_dim).alias("_w"),
                               "_d", "_n", per_dim.cast("int").alias("_last")), "cells")
    t = train.join(grid, keys).select(*keys, F.col(x).alias("_tx"), F.col(label).alias("_lab"),
                                      _cells(F.slice(x, 1, F.size("_lo")), F.col("_lo"), F.col("_w")).alias("_cell"))
    offsets = F.transform(F.sequence(F.lit(0), F.pow(F.lit(3), F.col("_d")).cast("int") - 1),
                          lambda code: F.transform(F.sequence(F.lit(0), F.col("_d") - 1),
                                                   lambda i: (F.floor(code / F.pow(F.lit(3), i)) % 3).cast("int") - 1))
    home = _cells(F.slice(x, 1, F.size("_lo")), F.col("_lo"), F.col("_w"))
    ek = [*keys, ident]
    e = evals.join(grid, keys).select(*ek, F.col(x).alias("_x"), home.alias("_home"), F.array_min("_w").alias("_reach"), "_d", "_last")
    near = e.select(*ek, "_x", "_reach", "_last", F.explode(F.transform(offsets, lambda o: F.zip_with("_home", o, lambda a, b: a + b))).alias("_cell"))
    # No train row lies beyond the first and last cell.
    near = near.filter(F.forall("_cell", lambda c: c.between(0, F.col("_last")))).drop("_last")
    dist = lambda a, b: F.sqrt(F.aggregate(F.zip_with(a, b, lambda p, q: (p - q) * (p - q)), F.lit(0.0), lambda acc, v: acc + v))
    # Either side can be many times its size on disk, by which Spark would choose one to send whole to every task.
    cand = near.join(t.hint("merge"), [*keys, "_cell"]).select(*ek, "_reach", "_lab", dist(F.col("_x"), F.col("_tx")).alias("_dist"))
    ranked = cand.withColumn("_r", F.row_number().over(Window.partitionBy(*ek).orderBy("_dist", "_lab")))
    top = stored(ranked.filter(F.col("_r") <= k).drop("_r"), "nearest")
    check = top.groupBy(*ek).agg(F.count(F.lit(1)).alias("_c"), F.max("_dist").alias("_kth"), F.first("_reach").alias("_reach"))
    sizes = grid.select(*keys, "_n")
    resolved = check.join(sizes, keys).filter(
        (F.col("_kth") <= F.col("_reach")) & (F.col("_c") >= F.least(F.lit(k), F.col("_n")))).select(*ek)
    fast = top.join(resolved, ek, "left_semi").select(*ek, "_dist", "_lab")
    rest = evals.join(resolved, ek, "left_anti")
    full = rest.join(train.select(*keys, F.col(x).alias("_tx"), F.col(label).alias("_lab")), keys).withColumn(
        "_dist", dist(F.col(x), F.col("_tx")))
    full = full.withColumn("_r", F.row_number().over(Window.partitionBy(*ek).orderBy("_dist", "_lab"))).filter(F.col("_r") <= k)
    neighbours = fast.unionByName(full.select(*ek, "_dist", "_lab"))
    zero = F.count_if(F.col("_dist") == 0)
    vote = neighbours.groupBy(*ek).agg(
        zero.alias("_z"),
        F.sum(F.when(F.col("_dist") == 0, F.col("_lab"))).alias("_zl"),
        F.sum(F.try_divide(F.col("_lab").cast("double"), F.col("_dist"))).alias("_wl"),
        F.sum(F.try_divide(F.lit(1.0), F.col("_dist"))).alias("_ws"),
    )
    score = F.when(F.col("_z") > 0, F.col("_zl").cast("double") / F.col("_z")).otherwise(F.col("_wl") / F.col("_ws"))
    return evals.join(vote.select(*ek, score.alias("score")), ek)


def landmark_rank(rows: DataFrame, keys: list[str], seed: Column | int, ident: str, purpose: str = "landmark") -> Column:
    """Seeded rank of each row within its group (for choosing a bounded landmark set)."""
    u = seeded_uniform(seed if isinstance(seed, Column) else F.lit(seed), F.lit(purpose), F.col(ident))
    return F.row_number().over(Window.partitionBy(*keys).orderBy(u, F.col(ident))) - 1
