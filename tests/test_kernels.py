"""Kernel features and diagnostics against a brute-force state-vector computation."""

import math
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from exceedance.operators import kernels as K


def state(x, feature_map="zz", reps=2, pairs="linear"):
    d = len(x)
    n = 2**d
    had = np.array([[(-1) ** bin(b & c).count("1") for c in range(n)] for b in range(n)]) / math.sqrt(n)
    if feature_map == "z":
        pp = []
    elif pairs == "linear":
        pp = [(i, i + 1) for i in range(d - 1)]
    else:
        pp = [(i, j) for i in range(d) for j in range(i + 1, d)]
    theta = np.zeros(n)
    for b in range(n):
        z = [1 - 2 * ((b >> i) & 1) for i in range(d)]
        theta[b] = sum(x[i] * z[i] for i in range(d)) + sum((math.pi - x[i]) * (math.pi - x[j]) * z[i] * z[j] for i, j in pp)
    psi = np.zeros(n, complex)
    psi[0] = 1
    for _ in range(reps):
        psi = np.exp(-1j * theta) * (had @ psi)
    return psi


@pytest.mark.parametrize("feature_map,reps,pairs", [("z", 1, "linear"), ("zz", 2, "linear"), ("zz", 1, "full"), ("zz", 2, "full")])
def test_phi_dot_products_equal_state_overlaps(spark, feature_map, reps, pairs):
    xs = [[0.3, 1.2], [2.0, 0.5], [3.1, 0.0], [0.1, 0.2, 0.3, 3.0], [1.0, 2.0, 3.0, 0.5], [0.0, 0.0, 0.0, 0.0]]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(xs)], "id long, x array<double>")
    got = {r.id: np.array(r.phi) for r in K.fidelity_features(df, "x", feature_map, reps, pairs).collect()}
    for i, x in enumerate(xs):
        assert len(got[i]) == 4 ** len(x)
        assert got[i] @ got[i] == pytest.approx(1.0)
        for j, y in enumerate(xs):
            if len(x) == len(y):
                want = abs(np.vdot(state(x, feature_map, reps, pairs), state(y, feature_map, reps, pairs))) ** 2
                assert got[i] @ got[j] == pytest.approx(want, abs=1e-12)


def test_z_map_one_repetition_is_product_of_cosines(spark):
    df = spark.createDataFrame([(0, [0.4, 1.7]), (1, [1.1, 0.2])], "id long, x array<double>")
    phi = {r.id: np.array(r.phi) for r in K.fidelity_features(df, "x", "z", 1).collect()}
    assert phi[0] @ phi[1] == pytest.approx(math.cos(0.4 - 1.1) ** 2 * math.cos(1.7 - 0.2) ** 2)


def test_unknown_settings_are_rejected(spark):
    df = spark.createDataFrame([(0, [0.4, 1.7])], "id long, x array<double>")
    with pytest.raises(ValueError):
        K.fidelity_features(df, "x", "pauli")
    with pytest.raises(ValueError):
        K.fidelity_features(df, "x", "zz", 2, "none")


@pytest.fixture(scope="module")
def expected(data_root):
    root = os.path.join(data_root, "sf0.001")
    s = duckdb.sql(f"select * from '{root}/encoded_samples.parquet'").df()
    out = {}
    for key, g in s.groupby(["study", "config_id", "seed"]):
        tr = g[g.partition == "train"].sort_values("position")
        p = np.array([state(list(x)) for x in tr.x])
        k = np.abs(p.conj() @ p.T) ** 2
        y = tr.target.to_numpy()
        n = len(tr)
        off = k[~np.eye(n, dtype=bool)]
        lam = np.clip(np.linalg.eigvalsh(k), 0, None)
        pr = lam / lam.sum()
        pr = pr[pr > 1e-12]
        iu = np.triu_indices(n, 1)
        same = (y[:, None] == y[None, :])[iu]
        yy = np.where(y == 1, 1.0, -1.0)
        out[key] = dict(
            n=n, mean=off.mean(), std=off.std(), min=off.min(), max=off.max(), p5=np.percentile(off, 5),
            p25=np.percentile(off, 25), p50=np.percentile(off, 50), p75=np.percentile(off, 75), p95=np.percentile(off, 95),
            effective_rank=math.exp(-(pr * np.log(pr)).sum()), positive=int((lam > 1e-12).sum()), max_eigenvalue=lam.max(),
            same_mean=k[iu][same].mean(), diff_mean=k[iu][~same].mean(), alignment=yy @ k @ yy / (n * np.linalg.norm(k)),
            diagonal_mean=np.diag(k).mean(), hist=np.bincount(np.minimum((off * 40).astype(int), 39), minlength=40),
            pairs=n * (n - 1) // 2, off=np.sort(off),
        )
    return out


def _check(rows, expected, cols):
    assert rows
    for r in rows:
        e = expected[(r.study, r.config_id, r.seed)]
        for c in cols:
            assert r[c] == pytest.approx(e[c], rel=1e-6, abs=1e-9), c


def test_large_groups_are_compared_in_blocks(spark):
    """Small blocks, positions with gaps and repeats, and uneven groups give the pairs of a plain join."""
    rng = np.random.default_rng(5)
    rows = [(g, p, int(pos), int(pos) % 2, rng.random(3).tolist()) for g, n in (("a", 23), ("b", 1), ("c", 8))
            for p, m in (("train", n), ("test", n // 2), ("validation", 3)) for pos in rng.integers(-5, 60, m)]
    frame = spark.createDataFrame(rows, "g string, partition string, position int, target int, phi array<double>")
    key = lambda r: (r[0], r[1], r[2], round(r[3], 9))
    train = sorted(key((g, i, j, np.dot(u, v))) for g, p, i, _, u in rows for h, q, j, _, v in rows
                   if g == h and p == q == "train" and i < j)
    cross = sorted(key((g, i, j, np.dot(u, v))) for g, p, i, _, u in rows for h, q, j, _, v in rows
                   if g == h and p != "train" and q == "train")
    for block_rows in (4, 1024):
        assert sorted(map(key, K.train_pairs(frame, ["g"], block_rows).select("g", "i", "j", "k").collect())) == train
        assert sorted(map(key, K.cross_pairs(frame, ["g"], block_rows).select("g", "i", "j", "k").collect())) == cross


def test_sums_of_many_groups_do_not_pile_up_in_a_task():
    """Sorted rows of 40 groups, cut into batches inside a group: a few groups are held at a time and none is split."""
    rng = np.random.default_rng(3)
    rows = pd.DataFrame({"study": np.repeat(np.arange(40), 7), "phi": list(rng.random((280, 16)))})
    room = 3 * 16 * 16 * 8
    frames = list(K.partial_moments(["study"], room)(rows[i : i + 50] for i in range(0, 280, 50)))
    assert max(map(len, frames)) == 3
    out = pd.concat(frames)
    assert out["study"].tolist() == list(range(40)) and (out["n"] == 7).all()


def test_gram_matrices_reach_python_one_by_one(spark):
    grams = spark.createDataFrame([(i, 2, [1.0, 0.0, 0.0, 1.0]) for i in range(5)], "study long, n long, g array<double>")
    ranks = K.effective_rank(grams, ["study"])
    assert "FlatMapGroupsInPandas" in ranks._jdf.queryExecution().optimizedPlan().toString()
    assert {r.study: r.effective_rank for r in ranks.collect()} == pytest.approx({i: 2.0 for i in range(5)})
