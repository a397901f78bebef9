"""Near-duplicate documents by one-permutation MinHash.

Each text becomes its set of distinct 5-word shingles. One hash pass drops every
shingle into one of ``BANDS * ROWS`` bins and keeps the smallest hash per bin; an
empty bin borrows the value of the first filled bin in a probe order of its own,
the same for every document, so that the chance that two documents agree in a bin
is their Jaccard similarity whatever their length. Documents that agree in all rows
of a band share a bucket. Each bucket is a star: its members are compared with its
centres only, so candidates grow with the members and not with their square.
Candidates are confirmed on the full shingle sets, and confirmed links are joined
into components.

A member may miss both centres and still reach the limit with another member. So
buckets that the first links leave in several components are gone through again: the
members outside the bucket's largest component are compared with all others by a
1 KB sketch each, block by block, and likely pairs are confirmed like the first ones.

At the limit similarity of 0.75 two documents miss all 40 buckets of 4 rows with a
chance of 3e-7.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exceedance.llm.bloom import possible_members
from exceedance.llm.staging import read_text_table, staged
from exceedance.session import checkpoint_root, ship_package

WORDS_PER_SHINGLE = 5
BANDS, ROWS = 40, 4
#: Links need intersection / union of at least this many hundredths.
LIMIT = 75
#: Cells of a sketch, and the share of equal cells from which a pair is confirmed on full
#: sets. At the limit similarity the share stays below it with a chance of 5e-6.
CELLS, LIKELY = 1024, 0.69
#: Members of a bucket that one block compares with as many others.
BLOCK = 1024

_BINS = BANDS * ROWS
_PROBES = np.stack([np.random.default_rng(i).permutation(_BINS) for i in range(_BINS)])
_ODD = np.random.default_rng(2024).integers(1, 2**63, size=WORDS_PER_SHINGLE + 2 * ROWS + 3, dtype=np.uint64) | np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of a common integer hash)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(text: bytes | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a UTF-8 text.

    ``bytes.lower`` and ``bytes.split`` touch ASCII letters and ASCII white space
    only. A text of fewer than five words is one shingle; one without words has none.
    """
    words = text.lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    h = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    n = min(len(words), WORDS_PER_SHINGLE)
    last = len(words) - n + 1
    total = np.full(last, n, np.uint64)
    for i in range(n):
        total = _mix(total + h[i : last + i] * _ODD[i])
    return np.unique(total)


def band_keys(hashes: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key per band for a non-empty sorted array of hashes."""
    bins = ((hashes >> np.uint64(32)) * np.uint64(_BINS)) >> np.uint64(32)
    filled, first = np.unique(bins, return_index=True)
    full = np.zeros(_BINS, bool)
    full[filled] = True
    smallest = np.zeros(_BINS, np.uint64)
    smallest[filled] = hashes[first]
    if len(filled) < _BINS:
        empty = np.flatnonzero(~full)
        probes = _PROBES[empty]
        smallest[empty] = smallest[probes[np.arange(len(empty)), full[probes].argmax(axis=1)]]
    rows = smallest.reshape(BANDS, ROWS)
    key = np.arange(BANDS, dtype=np.uint64)
    for i in range(ROWS):
        key = _mix(key + rows[:, i] * _ODD[WORDS_PER_SHINGLE + i])
    return key


def _signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            hashes = shingle_hashes(text)
            if len(hashes):
                spread = _mix(hashes)
                set_id = [int(hashes.sum().view(np.int64)), int(spread.sum().view(np.int64))]
                rows.append((len(hashes), set_id, band_keys(hashes).view(np.int64)))
            else:
                rows.append((0, None, None))
        yield pd.DataFrame(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": [r[0] for r in rows],
                "set_id": [r[1] for r in rows],
                "keys": [r[2] for r in rows],
            }
        )


def _shingle_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [shingle_hashes(text).view(np.int64) for text in batch["text"]]
        yield pd.DataFrame({"doc_id": batch["doc_id"], "shingles": sets})


def sketch(hashes: np.ndarray) -> np.ndarray:
    """One byte per cell from the smallest hash that falls into it; 0 marks an empty cell."""
    cells, first = np.unique((hashes >> np.uint64(32)) * np.uint64(CELLS) >> np.uint64(32), return_index=True)
    out = np.zeros(CELLS, np.uint8)
    out[cells] = hashes[first] % np.uint64(255) + np.uint64(1)
    return out


def likely_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Whether each left sketch agrees with each right one in enough of the cells filled in either."""
    filled_left, filled_right = (left > 0).astype(np.float32), (right > 0).astype(np.float32)
    either = filled_left.sum(1)[:, None] + filled_right.sum(1) - filled_left @ filled_right.T
    equal = np.stack([np.count_nonzero((right == row) & (row > 0), axis=1) for row in left])
    return equal >= LIKELY * either


def _sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        cells = [sketch(np.asarray(s, np.int64).view(np.uint64)).tobytes() for s in batch["shingles"]]
        yield pd.DataFrame({"doc_id": batch["doc_id"], "sketch": cells})


def _likely(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [np.empty((0, 2), np.int64)]
        for key, asking, others in zip(batch["key"], batch["asking"], batch["others"]):
            ids, groups, keys, cells = _columns(asking)
            other_ids, other_groups, other_keys, other_cells = _columns(others)
            i, j = np.nonzero((groups[:, None] != other_groups) & likely_pairs(cells, other_cells))
            # Members that share several buckets are reported by the first of them.
            first = (keys[i] == other_keys[j]).argmax(axis=1)
            here = keys[i, first] == key
            i, j = i[here], j[here]
            found.append(np.sort(np.stack([ids[i], other_ids[j]], axis=1), axis=1))
        pairs = np.unique(np.concatenate(found), axis=0)
        yield pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})


def _columns(members: list) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    ids = np.array([m["doc_id"] for m in members], np.int64)
    groups = np.array([m["component_id"] for m in members], np.int64)
    keys = np.array([m["keys"] for m in members], np.int64)
    return ids, groups, keys, np.frombuffer(b"".join(m["sketch"] for m in members), np.uint8).reshape(-1, CELLS)


def _across_components(
    classes: DataFrame, crowded: DataFrame, centres: DataFrame, linked: DataFrame, sets: DataFrame
) -> DataFrame:
    """Likely pairs (a, b), a < b, that share a bucket but not yet a component.

    Centres have met all members of their buckets and are left out. Every such pair has a
    member outside the largest component of the bucket. Those members ask; the askers and
    the members of a bucket are dealt into blocks, so a large bucket spreads over many tasks
    and a task holds two blocks at a time.
    """
    members = (
        crowded.join(centres.withColumnRenamed("centre", "doc_id"), ["key", "doc_id"], "left_anti")
        .join(linked, "doc_id", "left")
        .select("key", "doc_id", F.coalesce("component_id", "doc_id").alias("component_id"))
        .checkpoint()
    )
    parts = members.groupBy("key", "component_id").agg(F.count("*").alias("size"))
    mixed = (
        parts.groupBy("key")
        .agg(F.sum("size").alias("size"), F.max(F.struct("size", "component_id")).alias("largest"))
        .where("size > largest.size")
        .select(
            "key",
            F.col("largest.component_id").alias("main"),
            F.ceil(F.col("size") / BLOCK).alias("blocks"),
            F.ceil((F.col("size") - F.col("largest.size")) / BLOCK).alias("ask_blocks"),
        )
    )
    compared = members.join(mixed, "key").checkpoint()
    wanted = staged(compared.select("doc_id").distinct(), "compared")
    sketches = (
        possible_members(sets, wanted, "doc_id")
        .join(wanted, "doc_id", "left_semi")
        .mapInPandas(_sketches, "doc_id long, sketch binary")
        .join(possible_members(classes.select("doc_id", "keys"), wanted, "doc_id"), "doc_id")
    )
    dealt = compared.join(sketches, "doc_id").withColumn("deal", F.xxhash64("doc_id"))
    member = F.struct("doc_id", "component_id", "keys", "sketch").alias("member")
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    own = lambda count: F.pmod("deal", F.col(count))
    asking = dealt.where("component_id <> main").select(
        "key", own("ask_blocks").alias("i"), every("blocks").alias("j"), F.lit(True).alias("asks"), member
    )
    others = dealt.select("key", every("ask_blocks").alias("i"), own("blocks").alias("j"), F.lit(False).alias("asks"), member)
    blocks = asking.union(others).groupBy("key", "i", "j").agg(
        F.collect_list(F.when(F.col("asks"), F.col("member"))).alias("asking"),
        F.collect_list(F.when(~F.col("asks"), F.col("member"))).alias("others"),
    )
    return blocks.where("size(asking) > 0 AND size(others) > 0").select("key", "asking", "others").mapInPandas(_likely, "a long, b long").distinct()


def _crowded(classes: DataFrame) -> DataFrame:
    """(key, doc_id, size) for the members of every bucket that holds more than one."""
    members = classes.select("doc_id", F.explode("keys").alias("key"))
    shared = members.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    return members.join(shared, "key").select("key", "doc_id", "size").checkpoint()


def _centres(crowded: DataFrame) -> DataFrame:
    """(key, centre): one or two centres of every bucket.

    The first centre is the member that meets most other documents over all its
    buckets, which in a group of edited copies is the text they were made from; the
    second is the smallest id.
    """
    reach = crowded.groupBy("doc_id").agg(F.sum("size").alias("reach"))
    return (
        crowded.join(reach, "doc_id")
        .groupBy("key")
        .agg(F.max(F.struct("reach", "doc_id"))["doc_id"].alias("widest"), F.min("doc_id").alias("smallest"))
        .select("key", F.explode(F.array("widest", "smallest")).alias("centre"))
        .distinct()
        .checkpoint()
    )


def _stars(crowded: DataFrame, centres: DataFrame) -> DataFrame:
    """Candidate pairs (a, b), a < b: every bucket member with the bucket's centres."""
    return (
        crowded.join(centres, "key")
        .where("doc_id <> centre")
        .select(F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b"))
        .distinct()
    )


def _ids(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()


def _sets_of(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The full shingle set of every document in ``pairs``.

    Texts are the bulk of the data, so those without candidates are left out before the shuffle.
    """
    wanted = staged(_ids(pairs), "candidates")
    return staged(
        possible_members(docs, wanted, "doc_id").join(wanted, "doc_id", "left_semi").mapInPandas(_shingle_sets, "doc_id long, shingles array<long>"),
        "shingle-sets",
    )


def _confirmed(sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets reach the limit; ``pairs`` is read more than once."""
    sets = possible_members(sets, _ids(pairs), "doc_id")
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .where(100 * both >= LIMIT * (F.size("of_a") + F.size("of_b") - both))
        .select("a", "b")
    )


def components(links: DataFrame) -> DataFrame:
    """(doc_id, component_id) for every linked document; the id is the component's smallest.

    Alternates two star steps until nothing changes: each node hands its larger
    neighbours, then its smaller ones, to the smallest neighbour. The number of
    links never grows, and only their count and a checksum reach Spark's driver.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct().checkpoint()
    before = None
    while True:
        both_ways = edges.union(edges.select("v", "u"))
        lowest = both_ways.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        edges = both_ways.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = edges.groupBy("u").agg(F.min("v").alias("m"))
        handed = edges.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = handed.union(lowest.select("u", F.col("m").alias("v"))).distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("u").alias("doc_id"), F.col("v").alias("component_id"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id and kept.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored. A null,
    empty or blank text has no shingles and is its own component, as is a row without
    a doc_id, whose component is null and which is kept. Rows that repeat a doc_id
    count as one document and come back as often as they came. An empty table gives
    an empty result.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    signed = staged(
        texts.mapInPandas(_signatures, "doc_id long, n_shingles long, set_id array<long>, keys array<long>"),
        "signatures",
    )
    # Equal sets are one class; only its smallest id takes part in the search.
    classes = (
        signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("set_id", "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"), F.first("keys").alias("keys"), F.count("*").alias("copies"))
    )
    classes = staged(classes, "classes")
    crowded = _crowded(classes)
    centres = _centres(crowded)
    pairs = staged(_stars(crowded, centres), "pairs")
    sets = _sets_of(texts, pairs)
    linked = components(_confirmed(sets, pairs))
    likely = staged(_across_components(classes, crowded, centres, linked, sets), "likely-pairs")
    more = _confirmed(sets, likely)
    linked = components(linked.select(F.col("doc_id").alias("a"), F.col("component_id").alias("b")).union(more))
    named = (
        classes.join(linked, "doc_id", "left")
        .where("copies > 1 OR component_id IS NOT NULL")
        .select("set_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("found"))
    )
    return (
        signed.select("doc_id", "n_shingles", "set_id")
        .join(named, ["set_id", "n_shingles"], "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("found", "doc_id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate components of the whole ``documents`` table."""
    return near_duplicates(read_text_table(spark, root, "documents"))


def one_per_component(docs: DataFrame) -> DataFrame:
    """``docs`` with one document left of each near-duplicate component, columns unchanged."""
    dropped = near_duplicates(docs).where("NOT kept").select(F.col("doc_id").alias("__dropped"))
    return docs.join(dropped, docs["doc_id"] == dropped["__dropped"], "left_anti")
