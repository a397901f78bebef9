"""How filters interact when they are applied one after the other, in every possible order.

A document is removed by the first filter of the order that it fails, so all documents that
fail the same set of filters (their mask) are removed at the same step. Orders are numbered
as in a dictionary. Those that begin alike stand side by side, so the orders in which a mask
is removed at a given step form a few intervals. Each mask's count is added where an interval
begins and taken off where it ends; a running sum over the orders then gives the documents
removed at every step of every order. The work per part of the data is fixed, whatever the
number of documents, and no order is ever simulated on documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from exceedance.llm.staging import read_text_table, staged

LEAST_WORDS = 100
LEAST_DISTINCT_PERCENT = 80
MOST_CAPITALS_PERCENT = 10
SYMBOLS = "[#$%&*|]"
#: One letter per filter: short, repetitive, shouting, symbols, copies of an earlier document.
FILTERS = "ABCDE"
COUNTS = ("n", "good", "toxic")


def removal_intervals(filters: int) -> Iterator[tuple[int, int, int, int]]:
    """(mask, step, first, end): orders first to end - 1 remove documents of that mask at that step (from 1).

    Bit i of a mask is set if filter i fails. An interval holds all orders that begin with
    filters that the mask passes, followed by one that it fails.
    """

    def beginnings(mask: int, passed: tuple[int, ...], first: int) -> Iterator[tuple[int, int, int, int]]:
        rest = [f for f in range(filters) if f not in passed]
        width = math.factorial(len(rest) - 1)
        for digit, f in enumerate(rest):
            start = first + digit * width
            if mask >> f & 1:
                yield mask, len(passed) + 1, start, start + width
            else:
                yield from beginnings(mask, (*passed, f), start)

    for mask in range(1, 2**filters):
        yield from beginnings(mask, (), 0)


def order_of(rank: int, letters: str) -> str:
    """The order of that number among all orders of ``letters``: its Lehmer code picks letter after letter."""
    rest, order = list(letters), ""
    while rest:
        digit, rank = divmod(rank, math.factorial(len(rest) - 1))
        order += rest.pop(digit)
    return order


def order_audit(masks: DataFrame, letters: str = FILTERS) -> DataFrame:
    """What each filter removes at each step of each order, per part.

    ``masks`` has rows (part, mask, n, good, toxic): documents of the part that fail exactly the
    filters in the mask, and how many of them are good and toxic. Rows may repeat; they are
    added up. The result has one row per part, order and step, zeros included.

    The number of filters is a design choice, not a property of the data: the tables made
    here grow with its factorial (120 orders for five filters).
    """
    spark = masks.sparkSession
    size, orders = len(letters), math.factorial(len(letters))
    spans = spark.createDataFrame(list(removal_intervals(size)), "mask int, step int, first int, end int")
    steps = [
        (rank * size + step, rank, order_of(rank, letters), step + 1, letters.index(order_of(rank, letters)[step]))
        for rank in range(orders)
        for step in range(size)
    ]
    steps = spark.createDataFrame(steps, "cell int, rank int, filter_order string, step int, filter int")

    masks = masks.groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in COUNTS])
    ends = F.explode(F.array(*[F.struct(F.col(c).alias("rank"), F.lit(sign).alias("sign")) for c, sign in (("first", 1), ("end", -1))]))
    changes = masks.join(F.broadcast(spans), "mask").select("part", "step", *COUNTS, ends.alias("at"))
    changes = changes.groupBy("part", "step", "at.rank").agg(*[F.sum(F.col(c) * F.col("at.sign")).alias(c) for c in COUNTS])

    fails = [F.sum(F.when(F.col("mask").bitwiseAND(1 << f) != 0, F.col("n")).otherwise(0)) for f in range(size)]
    alone = [F.sum(F.when(F.col("mask") == 1 << f, F.col("n")).otherwise(0)) for f in range(size)]
    totals = masks.groupBy("part").agg(F.sum("n").alias("total"), F.array(*fails).alias("fails"), F.array(*alone).alias("alone"))

    running = W.partitionBy("part", "step").orderBy("rank")
    so_far = W.partitionBy("part", "rank").orderBy("step")
    cells = totals.withColumn("cell", F.explode(F.sequence(F.lit(0), F.lit(orders * size - 1))))
    grid = cells.join(F.broadcast(steps), "cell").join(changes, ["part", "step", "rank"], "left")
    grid = grid.select("*", *[F.coalesce(F.sum(c).over(running), F.lit(0)).alias(f"removed_{c}") for c in COUNTS])
    return grid.select(
        "part",
        "filter_order",
        "step",
        (F.col("total") - F.sum("removed_n").over(so_far)).alias("kept"),
        F.col("removed_n").alias("removed"),
        (F.get("fails", F.col("filter")) - F.col("removed_n")).alias("redundant"),
        F.get("alone", F.col("filter")).alias("unique_fails"),
        F.col("removed_good").alias("good_lost"),
        F.col("removed_toxic").alias("toxic_lost"),
        F.sum("removed_n").over(W.partitionBy("part", "filter")).alias("shapley"),
    )


def failed_filters(docs: DataFrame) -> DataFrame:
    """(doc_id, part, mask, digest) of every document: the filters that its own text fails, as bits, and a text digest."""
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, r"[ \t-\r]+"), "")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"), words.alias("words"))
    n, distinct = F.size("words"), F.size(F.array_distinct("words"))
    capitals = F.length("text") - F.length(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    fails = [
        n < LEAST_WORDS,
        100 * distinct < LEAST_DISTINCT_PERCENT * n,
        100 * capitals.cast("long") > MOST_CAPITALS_PERCENT * F.length("text"),
        F.col("text").rlike(SYMBOLS),
    ]
    mask = sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails)), F.lit(0))
    return rows.select("doc_id", "part", mask.cast("int").alias("mask"), F.unhex(F.sha2("text", 256)).alias("digest"))


def mask_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, mask, n, good, toxic) of documents, with copies of earlier documents marked as failing the last filter.

    All rows of a text but those with its smallest doc_id are copies. The first rows are found
    by an equi-join on text and id and counted apart, so the copies of one text never meet in a task.
    """
    rows = staged(failed_filters(docs), "failed-filters")
    labels = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"), F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic")
    )
    firsts = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    copy = F.col("is_first").isNull() & F.col("doc_id").isNotNull()
    return (
        rows.join(labels, "doc_id", "left")
        .join(firsts, ["doc_id", "digest"], "left")
        .withColumn("mask", F.col("mask") + F.when(copy, 1 << FILTERS.index("E")).otherwise(0))
        .groupBy("part", "mask")
        .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))
    )


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The audit of the five text filters over ``docs``, per declared language.

    A null text is empty, a null language is the empty string. Documents without labels are
    neither good nor toxic; repeated labels of a document count once, as good or toxic if any
    of them says so. Repeated rows of one doc_id all count, and are no copies of each other;
    rows without doc_id are never copies. An empty table gives no rows.
    """
    return order_audit(mask_counts(docs, labels))


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """The audit over the tables ``documents`` and ``labels``."""
    return filter_interactions(read_text_table(spark, root, "documents"), read_text_table(spark, root, "labels"))
