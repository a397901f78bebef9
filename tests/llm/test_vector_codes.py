"""Codes and codebooks against comparing every part with every entry."""

import numpy as np
import pytest

from exceedance.llm import metric_tree, vector_codes

ROWS = "vec_id long, embedding array<float>, label int, code string, rows string"


def plain(vectors, parts, entries, rounds):
    """Codebooks, entries and errors by full comparison; vectors in the order of their ids."""
    cut = np.floor(np.array(vectors, dtype=np.float32).astype(float) * 256).astype(int).reshape(len(vectors), parts, -1).transpose(1, 0, 2)
    books = cut[:, :entries].copy()

    def nearest(points, book):
        squares = ((points[:, None] - book[None]) ** 2).sum(-1)
        return squares.argmin(1), squares.min(1)

    for _ in range(rounds):
        for points, book in zip(cut, books):
            owner = nearest(points, book)[0]
            for e in set(owner.tolist()):
                book[e] = points[owner == e].sum(0) // (owner == e).sum()
    found = [nearest(points, book) for points, book in zip(cut, books)]
    return books, np.stack([f[0] for f in found], 1), sum(f[1] for f in found)


def made(kind, n, width=64):
    rng = np.random.default_rng(3)
    if kind == "clusters":
        return rng.normal(size=(12, width))[rng.integers(0, 12, n)] + rng.normal(scale=0.02, size=(n, width))
    if kind == "ties":
        return rng.integers(-2, 3, (n, width)) / 256
    return np.vstack([np.zeros((n // 2, width)), rng.normal(size=(n - n // 2, width))])


@pytest.mark.parametrize("kind", ["clusters", "ties", "copies"])
def test_codes_equal_full_comparison(spark, kind, monkeypatch):
    vectors = made(kind, 1500)
    rows = [(i, v.tolist(), i % 3, None, "r") for i, v in enumerate(vectors)]
    coded, books = vector_codes.compressed(spark.createDataFrame(rows, ROWS).repartition(5))
    expected_books, codes, errors = plain(vectors, 16, 64, 2)
    assert (books == expected_books).all()
    got = {r.vec_id: r for r in coded.collect()}
    assert coded.columns == ["vec_id", "label", "rows", "code", "error"]
    for i in range(len(vectors)):
        assert (got[i].code, got[i].error) == ("".join(f"{c:02x}" for c in codes[i]), errors[i])


def test_balls_hold_their_points_and_some_are_owned_whole():
    points = np.floor(made("clusters", 3000, 4) * 256).astype(int)
    tree = metric_tree.metric_tree(points)
    for ball in range(len(tree.radius)):
        own = points[tree.order[tree.first[ball] : tree.end[ball]]]
        assert (own.sum(0) == tree.total[ball]).all()
        assert np.linalg.norm(own - tree.centre[ball], axis=1).max() <= tree.radius[ball] * (1 + 1e-9) + 1e-9
    looked_at = []
    squares = metric_tree._squares
    metric_tree._squares = lambda p, e: looked_at.append(len(p)) or squares(p, e)
    try:
        metric_tree.nearest_entries(tree, points, points[:12])
    finally:
        metric_tree._squares = squares
    assert sum(looked_at) < len(points)


def test_odd_rows(spark, tmp_path):
    nan, inf = float("nan"), float("inf")
    fine = [0.5] * 32
    rows = [(5, fine, 1), (5, fine, 1), (2, None, 1), (3, [], 1), (4, [nan] * 32, 1), (6, [None] * 32, 2), (7, [inf] * 32, 2)]
    rows += [(8, [1.0] * 16, 2), (None, [-1e30] * 32, None), (9, [0.25] * 32, None)]
    table = spark.createDataFrame([(*r, "c", "r") for r in rows], ROWS)
    coded, books = vector_codes.compressed(table)
    assert sorted((str(r.vec_id), r.error) for r in coded.collect()) == [("5", 0), ("5", 0), ("9", 0), ("None", 0)]
    assert books.shape == (16, 4, 2)
    coded, books = vector_codes.compressed(table.limit(0))
    assert coded.count() == 0 and books.shape[1] == 0
    table.write.parquet(str(tmp_path / "embeddings.parquet"))
    got = vector_codes.vector_codes(spark, str(tmp_path)).collect()
    assert len(got) == 4 and {r.label_error for r in got} == {0}


def test_labels_share_their_error(spark, tmp_path):
    rows = [(i, v.tolist(), None if i % 4 == 0 else i % 4, None, None) for i, v in enumerate(made("clusters", 300))]
    spark.createDataFrame(rows, ROWS).write.parquet(str(tmp_path / "embeddings.parquet"))
    got = vector_codes.vector_codes(spark, str(tmp_path)).collect()
    assert len(got) == 300
    for r in got:
        assert r.label_error == sum(o.error for o in got if o.label == r.label)
