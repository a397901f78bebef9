"""Shards that all hold the same mixture of sources, by proportional stratified interleaving.

Within each source the rows are put in a seeded random order. The row of rank r (from 0) of
n gets the place (r + u) / n, where u in [0, 1) is drawn once per source, so every source is
spread evenly over the interval from 0 to 1, and sources with a single row fall anywhere in
it. All rows are then sorted by place and cut into shards of equal length: any stretch of
the order holds each source in proportion, to within a row or two. Very many sources of a few
rows each add a little chance, as their rows do not fill every stretch alike.

Ranks are counted without bringing a source, or the whole table, into one task: rows are
dealt into ``STRETCHES`` narrow ranges of the value they are sorted by, the number of rows in
earlier ranges comes from a small table of counts, and only the order within a range is
sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from exceedance.llm.staging import read_text_table, staged

SHARDS = 8
SEED = 20240607
#: Ranges into which the shuffled order of each source, and the order of all rows, are cut.
STRETCH_BITS = 12
STRETCHES = 2**STRETCH_BITS


def _ranked(rows: DataFrame, keys: list[str], stretch: str, order: list[str]) -> DataFrame:
    """``rows`` with ``_rank``, from 0, and ``_total`` within ``keys``; ``stretch`` must not fall along ``order``."""
    counts = rows.groupBy(*keys, stretch).agg(F.count(F.lit(1)).alias("_rows"))
    whole = W.partitionBy(*keys)
    earlier = whole.orderBy(stretch).rowsBetween(W.unboundedPreceding, -1)
    counts = counts.select(
        *keys,
        stretch,
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_earlier"),
        F.sum("_rows").over(whole).alias("_total"),
    )
    within = F.row_number().over(W.partitionBy(*keys, stretch).orderBy(*order))
    return (
        rows.withColumn("_within", within)
        .join(counts, [*keys, stretch])
        .withColumn("_rank", F.col("_earlier") + F.col("_within") - 1)
        .drop("_earlier", "_within")
    )


def interleaved(rows: DataFrame, shards: int = SHARDS, source: str = "source", ident: str = "doc_id", seed: int = SEED) -> DataFrame:
    """``rows`` with ``shard``, from 0 to ``shards`` - 1, and ``slot``, the row's place in its shard, from 0.

    Shards differ by one row at most, and slots have no gaps. The same seed gives the same
    shards on any cluster. Rows move through two shuffles with all their columns, so leave
    out columns that can be joined or read later.

    Nulls in ``source`` form a source of their own. Rows that share ``ident`` (or have none)
    are told apart by their other columns (maps aside); rows that are equal in all columns are
    interchangeable. Existing columns ``shard`` and ``slot`` are replaced. An empty table
    gives an empty result.
    """
    kept = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    told_apart = [F.col(f"`{c}`") for c, kind in rows.dtypes if c in kept and c != ident and "map<" not in kind]
    packed = rows.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("_row"),
        F.coalesce(F.col(source).cast("string"), F.lit("")).alias("_source"),
        F.col(source).isNull().alias("_unnamed"),
        F.xxhash64(F.lit(seed), F.col(ident).cast("string"), *told_apart).alias("_draw"),
    )
    packed = packed.withColumn("_stretch", F.shiftright("_draw", 64 - STRETCH_BITS))
    order = ["_draw", f"_row.`{ident}`"]
    strata = _ranked(packed, ["_source", "_unnamed"], "_stretch", order)
    offset = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_source", "_unnamed"), 11) / F.lit(float(2**53))
    placed = strata.select("_row", "_draw", ((F.col("_rank") + offset) / F.col("_total")).alias("_place"))
    placed = staged(placed, "interleaved")
    # A table-wide order: one row per stretch meets in the window over the counts, never the rows themselves.
    placed = placed.withColumn("_stretch", F.floor(F.col("_place") * STRETCHES)).withColumn("_all", F.lit(0))
    ordered = _ranked(placed, ["_all"], "_stretch", ["_place", *order])
    shard = F.expr(f"_rank * {shards} div _total")
    first = F.expr(f"(shard * _total + {shards - 1}) div {shards}")
    return ordered.withColumn("shard", shard).select("_row.*", F.col("shard").cast("int").alias("shard"), (F.col("_rank") - first).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, files_per_shard: int = 1, **interleaving) -> None:
    """Write ``docs`` to ``path``, one folder ``shard=k`` per shard, its files in the order of the slots.

    File names sort like their contents, so reading a shard's files by name gives its rows by slot.
    """
    placed = interleaved(docs, shards, **interleaving)
    placed.repartitionByRange(shards * files_per_shard, "shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of every row of ``documents``, with the size and checksum of its text."""
    text = F.encode("text", "UTF-8")
    docs = read_text_table(spark, root, "documents").select(
        "doc_id",
        "source",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(b""))).alias("text_crc32"),
    )
    return interleaved(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source"
    )
