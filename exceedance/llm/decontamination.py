"""Benchmark passages inside training documents, found by one Aho-Corasick automaton.

The benchmark texts are normalised to words and cut into windows of ten words. Every
window becomes a pattern of one automaton over word numbers; each document is scanned
once, and matches are mapped back to offsets in the original text.

Each Python worker holds the automaton, so its size must be bounded: benchmarks of
more than ``BLOCK_CHARS`` characters are cut into blocks, and each further block costs
another scan. A usual benchmark is one block.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import repeat

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exceedance.llm.staging import read_text_table, staged
from exceedance.session import ship_package

WINDOW = 10
BLOCK_CHARS = 1_000_000

#: Lower-cases A-Z and turns ASCII characters other than letters and digits into spaces.
#: The bytes of all other characters belong to words.
_TO_WORDS = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256))

_FOUND = "n_words long, runs array<array<long>>, spans array<array<long>>, items array<string>"


def words_of(text: bytes | None) -> list[bytes]:
    """The normalised words of a UTF-8 text."""
    return text.translate(_TO_WORDS).split() if text else []


@lru_cache(maxsize=1)
def _automaton(items: tuple[tuple[str, bytes], ...]) -> tuple[dict[bytes, int], ahocorasick.Automaton]:
    """Word numbers from 1, and the automaton from windows to their length and items."""
    numbers: dict[bytes, int] = {}
    holders: dict[tuple[int, ...], tuple[int, set[str]]] = {}
    for item_id, text in items:
        words = [numbers.setdefault(w, len(numbers) + 1) for w in words_of(text)]
        for i in range(max(1, len(words) - WINDOW + 1) if words else 0):
            window = tuple(words[i : i + WINDOW])
            holders.setdefault(window, (len(window), set()))[1].add(item_id)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for window, found in holders.items():
        automaton.add_word(window, found)
    if holders:
        automaton.make_automaton()
    return numbers, automaton


def _runs(hit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of true values begin, and where they end (exclusive)."""
    edge = np.diff(np.concatenate(([0], hit.astype(np.int8), [0])))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def scan_text(text: bytes | None, items: tuple[tuple[str, bytes], ...]) -> tuple[int, list, list, list[str]]:
    """Word count, hit runs in words, the same runs in code points, and the items that occur."""
    words = words_of(text)
    numbers, automaton = _automaton(items)
    if not words or not len(automaton):
        return len(words), [], [], []
    matches = list(automaton.iter(tuple(map(numbers.get, words, repeat(0)))))
    if not matches:
        return len(words), [], [], []
    hit, found = np.zeros(len(words), bool), set()
    for end, (length, holders) in matches:
        hit[end - length + 1 : end + 1] = True
        found |= holders
    first, stop = _runs(hit)
    raw = np.frombuffer(text, np.uint8)
    begins, ends = _runs(np.frombuffer(text.translate(_TO_WORDS), np.uint8) != 32)
    points = np.concatenate(([0], np.cumsum((raw & 0xC0) != 0x80)))
    spans = np.stack([points[begins[first]], points[ends[stop - 1]]], axis=1)
    return len(words), np.stack([first, stop], axis=1).tolist(), spans.tolist(), sorted(found)


def _scan(shared) -> F.Column:
    @F.pandas_udf(_FOUND)
    def scan(texts: pd.Series) -> pd.DataFrame:
        items = shared.value
        return pd.DataFrame([scan_text(t, items) for t in texts], columns=["n_words", "runs", "spans", "items"])

    return scan


def _blocks(benchmark: DataFrame):
    """The items with an id and a text, block by block; an item's rows share a block."""
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("binary").alias("text")
    )
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n = 1 + int(size) // BLOCK_CHARS
    for i in range(n):
        block = items if n == 1 else items.where(F.pmod(F.xxhash64("item_id"), F.lit(n)) == i)
        yield tuple((r["item_id"], bytes(r["text"])) for r in block.collect())


def with_benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with a column ``found``: n_words, hit runs, their text spans, and item ids.

    ``docs`` needs ``text``; all its columns stay, except that a column named ``found``
    is replaced. Runs are [first word, end word) and spans [start, end) in code points;
    those of different blocks may overlap. Null and empty texts have no words. Items
    without id or text are ignored; an empty benchmark hits nothing.
    """
    spark = docs.sparkSession
    ship_package(spark)
    for i, block in enumerate(_blocks(benchmark)):
        found = _scan(spark.sparkContext.broadcast(block))(F.col("text").cast("binary"))
        if i == 0:
            docs = docs.withColumn("found", found)
            continue
        docs = staged(docs, "benchmark-block").withColumn("__more", found)
        merged = F.struct(
            "found.n_words",
            F.concat("found.runs", "__more.runs").alias("runs"),
            F.concat("found.spans", "__more.spans").alias("spans"),
            F.array_union("found.items", "__more.items").alias("items"),
        )
        docs = docs.withColumn("found", merged).drop("__more")
    return docs


def benchmark_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: word, hit and item counts, a digest of the items, contaminated, spans."""
    hit_words = F.array_distinct(F.flatten(F.transform("found.runs", lambda r: F.sequence(r[0], r[1] - 1))))
    return with_benchmark_hits(docs.select("doc_id", "text"), benchmark).select(
        "doc_id",
        F.col("found.n_words").alias("n_words"),
        F.size(hit_words).cast("long").alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("found.items"), ","), 256).alias("items_sha256"),
        (F.size("found.runs") > 0).alias("contaminated"),
        F.col("found.spans").alias("spans"),
    )


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in the whole ``documents`` table."""
    return benchmark_report(read_text_table(spark, root, "documents"), read_text_table(spark, root, "benchmark"))


def without_benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark window, columns unchanged."""
    marked = with_benchmark_hits(docs.withColumn("__keep", F.struct(*docs.columns)), benchmark)
    return marked.where(F.size("found.runs") == 0).select("__keep.*")
