"""Shards of made-up rows: equal lengths, the same mixture in each, the same result on any layout."""

import zlib
from collections import Counter

import pytest

from exceedance.llm import sharding

ROWS = "doc_id long, text string, source string, shard string, _rank int"


@pytest.fixture(scope="module")
def rows(spark):
    """A source with a third of all rows, middling ones, many with a single row, and one without a name."""
    sources = ["hot"] * 700 + [f"s{i % 7}" for i in range(1000)] + [f"only{i}" for i in range(300)] + [None] * 101
    return spark.createDataFrame([(i, f"text é {i % 50}", s, "old", 1) for i, s in enumerate(sources)], ROWS)


def test_shards_are_equal_and_hold_the_mixture(rows):
    got = sharding.interleaved(rows, 8).collect()
    assert sorted(r.doc_id for r in got) == list(range(2101))
    sizes = Counter(r.shard for r in got)
    assert set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    for k in range(8):
        assert sorted(r.slot for r in got if r.shard == k) == list(range(sizes[k]))
    for source, expected in (("hot", 87.5), (None, 12.6), ("s3", 17.9)):
        counts = Counter(r.shard for r in got if r.source == source)
        assert all(abs(counts[k] - expected) <= 3 for k in range(8)), (source, counts)
    singles = Counter(r.shard for r in got if (r.source or "").startswith("only"))
    assert min(singles.values()) >= 20  # 37.5 on average


def test_a_few_sources_are_dealt_to_the_row(rows):
    got = sharding.interleaved(rows.where("source = 'hot' or source like 's%'"), 8).collect()
    for source, expected in (("hot", 87.5), ("s3", 17.9)):
        counts = Counter(r.shard for r in got if r.source == source)
        assert all(abs(counts[k] - expected) < 2 for k in range(8)), (source, counts)


def test_order_is_seeded_and_independent_of_the_layout(rows):
    place = lambda df: {r.doc_id: (r.shard, r.slot) for r in df.collect()}
    once = place(sharding.interleaved(rows))
    assert place(sharding.interleaved(rows.repartition(13))) == once
    assert place(sharding.interleaved(rows, seed=1)) != once


def test_ranks_across_stretches_equal_a_plain_sort(rows):
    """The places of one source are its rows in the order of their draws, without gaps."""
    got = sharding.interleaved(rows.where("source = 'hot'"), 3).orderBy("shard", "slot").collect()
    assert len(got) == 700 and [r.shard for r in got] == sorted(r.shard for r in got)
    assert [r.doc_id for r in got] != sorted(r.doc_id for r in got)


def test_odd_rows(spark, rows):
    odd = spark.createDataFrame([(None, None, None, None, None)] * 3 + [(1, "a", "x", None, 2)] * 2 + [(1, "b", "x", None, 2)], ROWS)
    got = sharding.interleaved(odd, 4).collect()
    assert sorted((r.shard, r.slot) for r in got) == [(0, 0), (0, 1), (1, 0), (2, 0), (2, 1), (3, 0)]
    assert Counter(r.text for r in got) == {None: 3, "a": 2, "b": 1}
    assert sharding.interleaved(rows.limit(0)).count() == 0
    assert sharding.interleaved(odd, 9).count() == 6


def test_written_shards_read_back_in_order(spark, rows, tmp_path):
    path = str(tmp_path / "shards")
    sharding.write_shards(rows, path, 4, files_per_shard=2)
    expected = [(r.shard, r.slot, r.text) for r in sharding.interleaved(rows, 4).orderBy("shard", "slot").collect()]
    assert [(r.shard, r.slot, r.text) for r in spark.read.parquet(path).orderBy("shard", "slot").collect()] == expected


def test_query_columns(spark, tmp_path):
    texts = [None, "", "é", "plain"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'s' source").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    got = {r.doc_id: r for r in sharding.document_shards(spark, str(tmp_path)).collect()}
    for i, t in enumerate(texts):
        data = (t or "").encode()
        assert (got[i]["size"], got[i].text_crc32, got[i].law, got[i].grown_shard) == (len(data) + 1, zlib.crc32(data), "rows", None)
