"""Fidelity kernels as fixed-width feature vectors, their similarity joins and diagnostics.

The fidelity kernel of an angle-encoded sample is the squared overlap of two
encoded states, ``K(x, y) = |psi(x)^H psi(y)|^2``. Writing ``rho = psi psi^H``, the
vector ``phi(x)`` of the diagonal of ``rho`` and sqrt(2) times the real and
imaginary parts of its upper triangle gives ``K(x, y) = phi(x) . phi(y)`` exactly,
with 4^d entries for d inputs. ``phi`` is built JVM-side with higher-order array
functions, one projection per step.

Diagnostics that only need sums over pairs (mean, spread, class contrast,
alignment, eigenvalues) are computed from per-group moments of ``phi`` (class sums
and the Gram matrix ``G = Phi^T Phi``, at most 256 x 256), so they never build
pairs. Only outputs that are pairs by definition (the similarity tables, exact
percentiles, extremes and histograms) join samples pairwise. Their join deals each group
to a grid of row blocks, so one large group is spread over many tasks.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from exceedance.functions.columns import safe_div
from exceedance.operators.quantiles import exact_quantiles
from exceedance.session import checkpoint_root, ship_package

GROUP = ["study", "config_id", "seed"]
MAPS = ("z", "zz")
PAIRS = ("linear", "full")
QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)
#: Rows of each side that one cell of the pair grid compares.
BLOCK_ROWS = 1024
#: Bytes of finished Gram matrices that a task gathers before it hands them on.
HELD = 16 << 20


def _z(i: str) -> str:
    return f"(1 - 2 * ((b >> {i}) & 1))"


def theta_expr(x: str, feature_map: str, pairs: str) -> str:
    """SQL for the phase of basis entry ``b`` (a lambda variable) of input array ``x``."""
    single = f"aggregate(sequence(0, size({x}) - 1), 0D, (acc, i) -> acc + {x}[i] * {_z('i')})"
    if feature_map == "z":
        return single
    if pairs == "linear":
        inter = (
            f"aggregate(filter(sequence(0, size({x}) - 1), i -> i < size({x}) - 1), 0D, "
            f"(acc, i) -> acc + (pi() - {x}[i]) * (pi() - {x}[i + 1]) * {_z('i')} * {_z('(i + 1)')})"
        )
    else:
        inter = (
            f"aggregate(sequence(0, size({x}) - 1), 0D, (acc, i) -> acc + "
            f"aggregate(filter(sequence(0, size({x}) - 1), j -> j > i), 0D, "
            f"(acc2, j) -> acc2 + (pi() - {x}[i]) * (pi() - {x}[j]) * {_z('i')} * {_z('j')}))"
        )
    return f"({single} + {inter})"


def _check(feature_map: str, reps: int, pairs: str) -> None:
    if feature_map not in MAPS:
        raise ValueError(f"feature map must be one of {MAPS}, got {feature_map!r}")
    if pairs not in PAIRS:
        raise ValueError(f"pairs must be one of {PAIRS}, got {pairs!r}")
    if reps < 1:
        raise ValueError("repetitions must be at least 1")


def fidelity_features(rows: DataFrame, x: str = "x", feature_map: str = "zz", reps: int = 2,
                      pairs: str = "linear", out: str = "phi") -> DataFrame:
    """Add ``out``: the 4^d-entry vector whose dot products give the fidelity kernel.

    The state starts at basis entry 0; each repetition applies the normalised
    Walsh-Hadamard transform, then multiplies entry b by exp(-i theta_b).
    """
    _check(feature_map, reps, pairs)
    n = f"shiftleft(1, size({x}))"
    df = rows.withColumn(
        "_cs",
        F.expr(f"transform(sequence(0, {n} - 1), b -> named_struct('c', cos({theta_expr(x, feature_map, pairs)}), "
               f"'s', sin({theta_expr(x, feature_map, pairs)})))"),
    ).withColumn("_psi", F.expr(f"transform(sequence(0, {n} - 1), b -> named_struct('re', IF(b = 0, 1D, 0D), 'im', 0D))"))
    sign = "IF(bit_count(b & c) % 2 = 0, 1D, -1D)"
    for _ in range(reps):
        wht = (
            f"transform(sequence(0, {n} - 1), b -> aggregate(sequence(0, {n} - 1), named_struct('re', 0D, 'im', 0D), "
            f"(acc, c) -> named_struct('re', acc.re + {sign} * _psi[c].re, 'im', acc.im + {sign} * _psi[c].im), "
            f"acc -> named_struct('re', acc.re / sqrt({n}), 'im', acc.im / sqrt({n}))))"
        )
        phase = (
            "transform(_psi, (p, b) -> named_struct('re', p.re * _cs[b].c + p.im * _cs[b].s, "
            "'im', p.im * _cs[b].c - p.re * _cs[b].s))"
        )
        df = df.withColumn("_psi", F.expr(wht)).withColumn("_psi", F.expr(phase))
    upper = "flatten(transform(sequence(0, {n} - 1), b -> transform(filter(sequence(0, {n} - 1), c -> c > b), c -> {e})))"
    phi = (
        "concat(transform(_psi, p -> p.re * p.re + p.im * p.im), "
        + upper.format(n=n, e="sqrt(2D) * (_psi[b].re * _psi[c].re + _psi[b].im * _psi[c].im)")
        + ", "
        + upper.format(n=n, e="sqrt(2D) * (_psi[b].im * _psi[c].re - _psi[b].re * _psi[c].im)")
        + ")"
    )
    return df.withColumn(out, F.expr(phi)).drop("_cs", "_psi")


def dot(a: Column | str, b: Column | str) -> Column:
    """Dot product of two equal-length double arrays."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return F.aggregate(F.zip_with(a, b, lambda u, v: u * v), F.lit(0.0), lambda s, t: s + t)


def _side(features: DataFrame, group: list[str], partition: Column, suffix: str) -> DataFrame:
    return features.filter(partition).select(
        *group, F.col("position").alias(f"pos_{suffix}"), F.col("target").alias(f"target_{suffix}"),
        F.col("phi").alias(f"phi_{suffix}"), *( [F.col("partition")] if suffix == "i" else [] ),
    )


def _grid_join(left: DataFrame, right: DataFrame, group: list[str], block_rows: int) -> DataFrame:
    """All row pairs of ``left`` and ``right`` within each group, joined by cells of at most ``block_rows`` squared.

    Rows fall into blocks by position. Each row is sent once to every block of the other
    side, so no task receives more than a few cells, however large the group is.
    """
    blocks = F.ceil(F.count(F.lit(1)) / block_rows)
    sizes = left.groupBy(*group).agg(blocks.alias("_rows")).join(right.groupBy(*group).agg(blocks.alias("_cols")), group)
    block = lambda pos, n: F.pmod(F.coalesce(F.col(pos), F.lit(0)), F.col(n)).cast("long")
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    a = left.join(sizes, group).select(*left.columns, block("pos_i", "_rows").alias("_row"), each("_cols").alias("_col"))
    b = right.join(sizes, group).select(*right.columns, each("_rows").alias("_row"), block("pos_j", "_cols").alias("_col"))
    return a.join(b, [*group, "_row", "_col"])


def train_pairs(features: DataFrame, group=GROUP, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Every train pair i < j within a group with ``k = phi_i . phi_j`` and both targets."""
    group = list(group)
    train = F.col("partition") == "train"
    a = _side(features, group, train, "i").drop("partition")
    b = _side(features, group, train, "j")
    j = _grid_join(a, b, group, block_rows).filter(F.col("pos_i") < F.col("pos_j"))
    return j.select(*group, F.col("pos_i").alias("i"), F.col("pos_j").alias("j"), "target_i", "target_j",
                    dot("phi_i", "phi_j").alias("k"))


def cross_pairs(features: DataFrame, group=GROUP, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Similarity of each validation and test sample (i) to each train sample (j) of its group."""
    group = list(group)
    ev = _side(features, group, F.col("partition").isin("validation", "test"), "i")
    tr = _side(features, group, F.col("partition") == "train", "j")
    j = _grid_join(ev, tr, group, block_rows)
    return j.select(*group, "partition", F.col("pos_i").alias("i"), F.col("pos_j").alias("j"),
                    dot("phi_i", "phi_j").alias("k"))


def offdiag_stats(pairs: DataFrame, group=GROUP) -> DataFrame:
    """Distribution of k over ordered train pairs i != j (each i < j pair counted twice).

    Percentiles interpolate linearly at q (N - 1) over the N ordered values, which
    is what a frequency of 2 per unordered pair gives. ``pairs`` is read three times.
    """
    group = list(group)
    aggs = [
        F.avg("k").alias("mean"),
        F.stddev_pop("k").alias("std"),
        F.min("k").alias("min"),
        F.max("k").alias("max"),
    ]
    shares = {f"p{int(round(q * 100))}": q for q in QUANTILES}
    return pairs.groupBy(*group).agg(*aggs).join(exact_quantiles(pairs, group, "k", shares, copies=2), group).withColumn(
        "cv", F.when(F.col("mean") != 0, safe_div(F.col("std"), F.col("mean")))
    )


def _summed(lists: str) -> Column:
    """Element-wise sum of a list of equally long arrays."""
    rest = F.slice(lists, F.lit(2), F.size(lists))
    return F.aggregate(rest, F.get(lists, F.lit(0)), lambda s, v: F.zip_with(s, v, lambda a, b: a + b))


def phi_moments(features: DataFrame, group=GROUP) -> DataFrame:
    """Per group and class of the train rows: n, sum of phi, of |phi|^2, of |phi|^4, and sum of phi phi^T.

    Each task sums its own rows with NumPy first (a map-side combine), so only one
    set of partial sums per task, group and class enters the shuffle; the Gram
    part has dim^2 entries (at most 65,536 for four inputs). A task's rows are sorted by
    group and class, so finished sums are handed on and do not pile up with the number of
    groups. The result is kept in the checkpoint folder, as diagnostics read it several times.
    """
    spark = features.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    group = list(group)
    train = features.filter(F.col("partition") == "train").select(*group, "target", "phi")
    keys = [*group, "target"]
    fields = [f for f in train.schema.fields if f.name in keys]
    arr = T.ArrayType(T.DoubleType())
    schema = T.StructType([*fields, T.StructField("n", T.LongType()), T.StructField("sq", T.DoubleType()),
                           T.StructField("sq2", T.DoubleType()), T.StructField("s", arr), T.StructField("g", arr)])
    parts = train.sortWithinPartitions(*keys).mapInPandas(partial_moments(keys), schema)
    sums = parts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("sq").alias("sq"), F.sum("sq2").alias("sq2"),
                                    F.collect_list("s").alias("_s"), F.collect_list("g").alias("_g"))
    return sums.select(*keys, "n", "sq", "sq2", _summed("_s").alias("s"), _summed("_g").alias("g")).checkpoint()


def partial_moments(keys: list[str], held_bytes: int = HELD):
    """mapInPandas body: the sums of :func:`phi_moments` over a task's rows, which come sorted by ``keys``."""

    def frame(acc: dict) -> pd.DataFrame:
        rows = [(*key, n, float(sq), float(sq2), s, g.ravel()) for key, (n, sq, sq2, s, g) in acc.items()]
        return pd.DataFrame(rows, columns=[*keys, "n", "sq", "sq2", "s", "g"])

    def partial(batches):
        acc: dict = {}
        held = 0
        for pdf in batches:
            for key, part in pdf.groupby(keys, sort=False):
                key = key if isinstance(key, tuple) else (key,)
                mat = np.stack(part["phi"].to_numpy())
                norms = (mat * mat).sum(axis=1)
                if key not in acc and held >= held_bytes:
                    yield frame(acc)
                    acc, held = {}, 0
                n, sq, sq2, s, g = acc.get(key, (0, 0.0, 0.0, 0.0, 0.0))
                held += 0 if key in acc else 8 * mat.shape[1] ** 2
                acc[key] = (n + len(part), sq + norms.sum(), sq2 + (norms * norms).sum(), s + mat.sum(axis=0), g + mat.T @ mat)
        yield frame(acc)

    return partial


def _norm2(a: Column) -> Column:
    return F.aggregate(a, F.lit(0.0), lambda s, v: s + v * v)


def class_contrast(moments: DataFrame, group=GROUP) -> DataFrame:
    """Mean same-class minus mean different-class k over train pairs i < j, from class sums."""
    group = list(group)
    m = moments.groupBy(*group).agg(
        F.max(F.when(F.col("target") == 0, F.col("n"))).alias("n0"),
        F.max(F.when(F.col("target") == 1, F.col("n"))).alias("n1"),
        F.max(F.when(F.col("target") == 0, F.col("sq"))).alias("sq0"),
        F.max(F.when(F.col("target") == 1, F.col("sq"))).alias("sq1"),
        F.max(F.when(F.col("target") == 0, F.col("s"))).alias("s0"),
        F.max(F.when(F.col("target") == 1, F.col("s"))).alias("s1"),
    )
    n0 = F.coalesce("n0", F.lit(0)).cast("double")
    n1 = F.coalesce("n1", F.lit(0)).cast("double")
    same_n = n0 * (n0 - 1) / 2 + n1 * (n1 - 1) / 2
    same_sum = (F.coalesce(_norm2(F.col("s0")) - F.col("sq0"), F.lit(0.0))
                + F.coalesce(_norm2(F.col("s1")) - F.col("sq1"), F.lit(0.0))) / 2
    diff_n = n0 * n1
    diff_sum = dot("s0", "s1")
    out = m.select(
        *group,
        F.when(same_n > 0, same_sum / same_n).alias("same_mean"),
        F.when(diff_n > 0, diff_sum / diff_n).alias("diff_mean"),
    )
    return out.withColumn("contrast", F.col("same_mean") - F.col("diff_mean"))


def gram(moments: DataFrame, group=GROUP) -> DataFrame:
    """Per group: n and the Gram matrix ``G = sum phi phi^T`` of all train rows (row-major array)."""
    group = list(group)
    sums = moments.groupBy(*group).agg(F.sum("n").alias("n"), F.collect_list("g").alias("_g"))
    return sums.select(*group, "n", _summed("_g").alias("g"))


def effective_rank(grams: DataFrame, group=GROUP, eps: float = 1e-12) -> DataFrame:
    """Effective rank and eigenvalue summary of each train kernel, from the eigenvalues of G.

    The non-zero eigenvalues of the n x n kernel equal those of G; the rest are 0.
    """
    ship_package(grams.sparkSession)
    group = list(group)
    fields = [f for f in grams.schema.fields if f.name in group]
    schema = T.StructType([
        *fields, T.StructField("n", T.IntegerType()), T.StructField("effective_rank", T.DoubleType()),
        T.StructField("positive", T.IntegerType()), T.StructField("max_eigenvalue", T.DoubleType()),
        T.StructField("min_positive", T.DoubleType()),
    ])

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        g = np.asarray(pdf["g"].iloc[0], dtype=float)
        dim = int(round(math.sqrt(len(g))))
        lam = np.clip(np.linalg.eigvalsh(g.reshape(dim, dim)), 0.0, None)
        total = lam.sum()
        pos = lam[lam > eps]
        if total > 0:
            p = lam / total
            p = p[p > eps]
            er = float(math.exp(-(p * np.log(p)).sum()))
        else:
            er = None
        row = (*[pdf[k].iloc[0] for k in group], int(pdf["n"].iloc[0]), er, int(len(pos)),
               float(lam.max()) if len(lam) else None, float(pos.min()) if len(pos) else None)
        return pd.DataFrame([row], columns=[f.name for f in schema.fields])

    # a matrix has up to 65,536 entries: each comes to Python on its own, not in batches of thousands
    return grams.groupBy(*group).applyInPandas(solve, schema)


def alignment(moments: DataFrame, grams: DataFrame, group=GROUP) -> DataFrame:
    """Uncentred alignment ``y^T K y / (n ||K||_F)`` with y = +-1, diagonal included.

    ``y^T K y = |s1 - s0|^2`` from class sums and ``||K||_F = ||G||_F``; null
    unless both classes occur.
    """
    group = list(group)
    m = moments.groupBy(*group).agg(
        F.max(F.when(F.col("target") == 0, F.col("s"))).alias("s0"),
        F.max(F.when(F.col("target") == 1, F.col("s"))).alias("s1"),
    )
    j = m.join(grams, group)
    ysum = F.zip_with("s1", "s0", lambda a, b: a - b)
    value = _norm2(ysum) / (F.col("n").cast("double") * F.sqrt(_norm2(F.col("g"))))
    return j.select(*group, F.when(F.col("s0").isNotNull() & F.col("s1").isNotNull(), value).alias("alignment"))


def moment_stats(moments: DataFrame, grams: DataFrame, group=GROUP) -> DataFrame:
    """Mean and population std of k over ordered train pairs i != j, from moments.

    sum_{i != j} k = |s|^2 - sum |phi|^2 and sum_{i != j} k^2 = ||G||_F^2 - sum |phi|^4.
    """
    group = list(group)
    tot = moments.groupBy(*group).agg(F.sum("sq").alias("sq"), F.sum("sq2").alias("sq2"), F.collect_list("s").alias("_s")).select(
        *group, "sq", "sq2", _summed("_s").alias("s"))
    j = tot.join(grams, group)
    pairs = F.col("n").cast("double") * (F.col("n").cast("double") - 1)
    mean = (_norm2(F.col("s")) - F.col("sq")) / pairs
    second = (_norm2(F.col("g")) - F.col("sq2")) / pairs
    return j.select(
        *group, "n",
        F.when(pairs > 0, mean).alias("mean"),
        F.when(pairs > 0, F.sqrt(F.greatest(second - mean * mean, F.lit(0.0)))).alias("std"),
        (F.col("sq") / F.col("n")).alias("diagonal_mean"),
    )


def histogram(pairs: DataFrame, group=GROUP, bins: int = 40) -> DataFrame:
    """Density of k over ordered pairs i != j in ``bins`` equal bins on [0, 1]; 1 falls in the last."""
    group = list(group)
    b = F.least(F.greatest(F.floor(F.col("k") * bins).cast("int") + 1, F.lit(1)), F.lit(bins))
    counts = pairs.groupBy(*group, b.alias("bin")).agg((F.count(F.lit(1)) * 2).alias("count"))
    totals = counts.groupBy(*group).agg(F.sum("count").alias("_total"))
    grid = totals.select(*group, "_total", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, [*group, "bin"], "left").withColumn("count", F.coalesce("count", F.lit(0)).cast("bigint"))
    return out.select(
        *group, "bin",
        ((F.col("bin") - 1) / F.lit(float(bins))).alias("lower"),
        (F.col("bin") / F.lit(float(bins))).alias("upper"),
        "count",
        (F.col("count") / (F.col("_total") * F.lit(1.0 / bins))).alias("density"),
    )


def approx_quantiles(pairs: DataFrame, group=GROUP, quantiles=QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of k over ordered pairs, with rank error about N / accuracy.

    Each unordered pair stands for two equal ordered values, so the quantiles of the
    i < j values are those of the ordered ones.
    """
    group = list(group)
    q = pairs.groupBy(*group).agg(F.percentile_approx("k", list(quantiles), accuracy).alias("_v"))
    return q.select(*group, F.explode(F.arrays_zip(F.array(*[F.lit(float(x)) for x in quantiles]).alias("q"),
                                                   F.col("_v").alias("value"))).alias("_z")).select(
        *group, F.col("_z.q").alias("q"), F.col("_z.value").alias("value"))


def diagnostics(features: DataFrame, group=GROUP) -> DataFrame:
    """One audit row per train kernel: shape, symmetry, diagonal, finiteness and summaries.

    ``K = Phi Phi^T`` is symmetric by construction, so ``symmetric`` is true for every
    kernel built here; finiteness is checked on every phi entry.
    """
    group = list(group)
    moments = phi_moments(features, group)
    grams = gram(moments, group)
    stats = moment_stats(moments, grams, group)
    contrast = class_contrast(moments, group).select(*group, "contrast")
    align = alignment(moments, grams, group)
    train = features.filter(F.col("partition") == "train")
    finite = train.groupBy(*group).agg(
        F.bool_and(F.forall("phi", lambda v: ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))).alias("finite")
    )
    out = stats.join(finite, group).join(contrast, group, "left").join(align, group, "left")
    return out.select(
        *group, F.col("n").cast("int").alias("n"), F.lit(True).alias("symmetric"),
        "diagonal_mean", "finite", "mean", "std", "contrast", "alignment",
    )
