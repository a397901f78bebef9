"""Models on vectors of more than four values, strict audits, and cut-offs chosen on validation."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from exceedance.operators import  models, splits


@pytest.mark.parametrize("width", [2, 4, 6, 8])
def test_nearest_neighbours_match_brute_force(spark, width):
    rng = np.random.default_rng(width)
    train, evals = rng.normal(size=(120, width)), rng.normal(size=(25, width))
    y = (train[:, 0] > 0).astype(int)
    tdf = spark.createDataFrame([("g", v.tolist(), int(t)) for v, t in zip(train, y)], "g string, x array<double>, target int")
    edf = spark.createDataFrame([("g", i, v.tolist()) for i, v in enumerate(evals)], "g string, id int, x array<double>")
    got = {r.id: r.score for r in models.knn_scores(tdf, edf, ["g"], "x", "target", "id", 5).collect()}
    for i, v in enumerate(evals):
        d = np.linalg.norm(train - v, axis=1)
        near = np.argsort(d)[:5]
        assert got[i] == pytest.approx(np.average(y[near], weights=1 / d[near]))


def test_fourier_features_of_eight_values(spark):
    a, b = np.linspace(0, 1, 8), np.linspace(0.3, 0.9, 8)
    df = spark.createDataFrame([(a.tolist(),), (b.tolist(),)], "x array<double>")
    p, q = (np.array(r.f) for r in df.select(models.rbf_features(F.col("x"), F.lit(0.5)).alias("f")).collect())
    assert p @ q == pytest.approx(np.exp(-0.5 * ((a - b) ** 2).sum()), abs=0.15)


def test_strict_audit_fails_on_a_leak(spark):
    schema = "station_id int, partition string, leak boolean, empty boolean"
    clean = spark.createDataFrame([(1, "train", False, False)], schema)
    assert splits.assert_clean_audit(clean).count() == 1
    with pytest.raises(Exception, match="split audit failed for 1 train"):
        splits.assert_clean_audit(spark.createDataFrame([(1, "train", True, False)], schema)).count()
