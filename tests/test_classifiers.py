"""Per-group classifiers against brute-force NumPy checks on small hand-built groups."""

import math

import numpy as np
import pytest

from exceedance.operators import models as M

KEYS = ["g"]


def _rows(spark, seed=0, n=60, d=2, groups=("a", "b")):
    rng = np.random.default_rng(seed)
    out = []
    for g in groups:
        for i in range(n):
            x = rng.normal(size=d)
            y = int(x[0] + 0.5 * rng.normal() > 0.8)
            out.append((g, i, [float(v) for v in x], y))
    # odd rows: an exact duplicate and a one-class group that must drop out
    out.append(("a", n, out[0][2], out[0][3]))
    out += [("solo", i, [float(i), 0.0], 0) for i in range(5)]
    return spark.createDataFrame(out, "g string, position int, x array<double>, target int")


def _group_arrays(pdf, g):
    part = pdf[pdf.g == g]
    x = np.vstack(part.x.values)
    y = np.where(part.target.values == 1, 1.0, -1.0)
    n, npos = len(part), int((part.target == 1).sum())
    s = np.where(part.target.values == 1, n / (2 * npos), n / (2 * (n - npos)))
    return x, y, s


def test_class_weights_and_prior(spark):
    df = _rows(spark)
    w = {(r.g, r.target): (r.rows, r.weight) for r in M.class_weights(df, KEYS).collect()}
    pdf = df.toPandas()
    for (g, t), (rows, weight) in w.items():
        n = int((pdf.g == g).sum())
        assert rows == int(((pdf.g == g) & (pdf.target == t)).sum())
        assert weight == pytest.approx(n / (2 * rows))
    prior = {r.g: (r.score, r.y_pred) for r in M.prior_baseline(df, df, KEYS).select("g", "score", "y_pred").distinct().collect()}
    assert prior["solo"] == (0.0, 0)
    assert prior["a"][0] == pytest.approx(pdf[pdf.g == "a"].target.mean())


@pytest.mark.parametrize("d", [2, 4])
def test_knn_matches_brute_force(spark, d):
    rng = np.random.default_rng(d)
    train = [("a", i, [float(v) for v in rng.normal(size=d)], int(rng.random() < 0.3)) for i in range(80)]
    train.append(("a", 80, [0.5] * d, 1))  # an evaluation point will sit exactly on this train row
    evals = [("a", 1000 + i, [float(v) for v in rng.normal(scale=2.0, size=d)], 0) for i in range(40)]
    evals.append(("a", 2000, [0.5] * d, 0))
    schema = "g string, sample_id long, x array<double>, target int"
    tdf, edf = spark.createDataFrame(train, schema), spark.createDataFrame(evals, schema)
    got = {r.sample_id: r.score for r in M.knn_scores(tdf, edf, KEYS, "x", "target", "sample_id", 5).collect()}
    tx = np.array([t[2] for t in train])
    ty = np.array([t[3] for t in train])
    for _, sid, x, _ in evals:
        dist = np.sqrt(((tx - np.array(x)) ** 2).sum(axis=1))
        near = np.argsort(dist, kind="stable")[:5]
        if np.any(dist[near] == 0):
            want = ty[near][dist[near] == 0].mean()
        else:
            w = 1 / dist[near]
            want = (w * ty[near]).sum() / w.sum()
        assert got[sid] == pytest.approx(want, abs=1e-9)


def test_knn_searches_the_cells_once(spark):
    tdf = spark.createDataFrame([("a", i, [float(i), float(i % 3)], i % 2) for i in range(30)], "g string, sample_id long, x array<double>, target int")
    plan = M.knn_scores(tdf, tdf, KEYS, "x", "target", "sample_id", 5)._jdf.queryExecution().optimizedPlan().toString()
    assert "explode" not in plan


def test_poly_features_reproduce_the_kernel(spark):
    xs = [[0.3, 1.2], [2.0, -0.5], [0.1, 0.2, 0.3, 3.0], [1.0, 2.0, -3.0, 0.5]]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(xs)], "id long, x array<double>")
    from pyspark.sql import functions as F

    got = {r.id: np.array(r.f) for r in df.select("id", M.poly_features(F.col("x"), F.lit(0.7), 3).alias("f")).collect()}
    for i, a in enumerate(xs):
        for j, b in enumerate(xs):
            if len(a) == len(b):
                assert got[i] @ got[j] == pytest.approx((0.7 * np.dot(a, b)) ** 3, rel=1e-9, abs=1e-12)


def test_rbf_features_approximate_the_kernel(spark):
    from pyspark.sql import functions as F

    xs = [[0.3, 1.2], [0.5, 1.0], [2.0, -0.5]]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(xs)], "id long, x array<double>")
    got = {r.id: np.array(r.f) for r in df.select("id", M.rbf_features(F.col("x"), F.lit(0.5)).alias("f")).collect()}
    for i, a in enumerate(xs):
        for j, b in enumerate(xs):
            exact = math.exp(-0.5 * np.sum((np.array(a) - np.array(b)) ** 2))
            assert got[i] @ got[j] == pytest.approx(exact, abs=0.2)


def test_calibrated_scores_are_probabilities_and_rank_like_margins(spark):
    df = _rows(spark, seed=5, n=90)
    evals = df.filter("g = 'a'")
    cal = M.calibrated_scores(df, evals, KEYS, ["position"], "x").toPandas()
    margin = M.fit_and_score(df, evals, KEYS, "x", "hinge").toPandas()
    assert cal.score.between(0, 1).all()
    both = cal.merge(margin[["position", "score"]], on="position", suffixes=("_p", "_m"))
    assert np.corrcoef(both.score_p, both.score_m)[0, 1] > 0.8
