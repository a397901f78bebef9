"""Short codes for vectors: each is cut into parts, and each part is replaced by the nearest entry of a codebook.

Codebooks are fitted by rounds of assigning every part to its nearest entry and moving the
entries to the mean of their parts. Vectors are packed into blocks, and each block keeps one
metric tree per part, built once and stored. A round goes down the trees and adds up cached
sums of balls that belong to one entry as a whole; only the sums of each entry leave the
tasks, a few thousand numbers whatever the number of vectors. Components become integers
first, so results are exact and do not depend on how vectors are dealt into blocks.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from exceedance.llm.metric_tree import MetricTree, metric_tree, nearest_entries
from exceedance.llm.staging import read_text_table, staged
from exceedance.session import ship_package

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
#: Larger components count as this, so that sums of squares stay exact.
MOST = 2**27
VECTORS_PER_BLOCK = 4096


def _integers(vectors: pa.Array) -> np.ndarray:
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)
    return np.clip(np.floor(rows * SCALE), -MOST, MOST).astype(np.int64)


def _packed(arrays: dict[str, np.ndarray]) -> bytes:
    file = io.BytesIO()
    np.savez(file, **arrays)
    return file.getvalue()


def _to_blocks(vector: str, parts: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Blocks of vectors: their other columns as an Arrow stream, and the points and tree of each part."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, VECTORS_PER_BLOCK):
                block = batch.slice(start, VECTORS_PER_BLOCK)
                arrays = {}
                for i, points in enumerate(np.split(_integers(block[vector]), parts, axis=1)):
                    arrays |= {f"{i}.{name}": value for name, value in vars(metric_tree(points)).items()} | {f"{i}.points": points}
                file = pa.BufferOutputStream()
                others = block.drop_columns([vector])
                with pa.ipc.new_stream(file, others.schema) as stream:
                    stream.write_batch(others)
                rows = pa.array([file.getvalue().to_pybytes()], pa.binary())
                yield pa.record_batch([rows, pa.array([_packed(arrays)], pa.binary())], ["rows", "trees"])

    return run


def _assigned(trees: bytes, codebooks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per part of a block: its points, their entries, and the count and sum of each entry's points."""
    arrays = np.load(io.BytesIO(trees))
    for i, entries in enumerate(codebooks):
        tree = MetricTree(**{name: arrays[f"{i}.{name}"] for name in MetricTree.__dataclass_fields__})
        yield arrays[f"{i}.points"], *nearest_entries(tree, arrays[f"{i}.points"], entries)


def _entry_sums(codebooks: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(part, entry, place, n, total): one row per component of each entry, for the blocks of a task."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros(codebooks.shape, dtype=np.int64), np.zeros(codebooks.shape, dtype=np.int64)
        for batch in batches:
            for trees in batch["trees"]:
                for i, (_, _, n, total) in enumerate(_assigned(trees.as_py(), codebooks)):
                    counts[i] += n[:, None]
                    totals[i] += total
        part, entry, place = np.nonzero(counts)
        columns = [part, entry, place, counts[part, entry, place], totals[part, entry, place]]
        yield pa.record_batch([pa.array(c) for c in columns], ["part", "entry", "place", "n", "total"])

    return run


def _coded(codebooks: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The other columns of each vector with its code and its squared error."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, trees in zip(batch["rows"], batch["trees"], strict=True):
                codes, error = [], 0
                for i, (points, entry, _, _) in enumerate(_assigned(trees.as_py(), codebooks)):
                    codes.append(entry.astype(np.uint8))
                    error = error + ((points - codebooks[i][entry]) ** 2).sum(axis=1)
                texts = pa.array([row.tobytes().hex() for row in np.stack(codes, axis=1)])
                others = next(iter(pa.ipc.open_stream(rows.as_py())))
                yield pa.record_batch([*others.columns, texts, pa.array(error)], [*others.schema.names, "code", "error"])

    return run


def usable_vectors(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows whose vector is not null or empty and has only finite components."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return rows.where((F.size(vector) > 0) & finite)


def compressed(
    rows: DataFrame, ident: str = "vec_id", vector: str = "embedding", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[DataFrame, np.ndarray]:
    """``rows`` with ``code`` and ``error`` in place of the vector, and the codebooks (part, entry, component).

    Codebooks start from the vectors with the smallest ``ident`` (equal ones: the smaller vector
    first). A code holds two hex digits per part; ``error`` is the squared distance between the
    vector, in whole steps of 1 / ``SCALE``, and what its code stands for.

    Rows with a vector that is null, empty or not finite are left out, and so are vectors of
    another length than the first one, which cannot be compared with it. With fewer vectors than
    entries, codebooks are smaller. Repeated rows all count. Other columns are kept, except that
    ``code`` and ``error`` are replaced. An empty table gives an empty result and empty codebooks.
    """
    if entries > 256:
        raise ValueError("a code has one byte per part, so a codebook holds 256 entries at most")
    spark = rows.sparkSession
    ship_package(spark)
    rows = usable_vectors(rows.drop("code", "error"), vector)
    first = rows.select(ident, vector).orderBy(F.asc_nulls_last(ident), vector).limit(entries).toArrow()[vector].combine_chunks()
    width = len(first[0]) if len(first) else parts
    if width % parts:
        raise ValueError(f"vectors of {width} components cannot be cut into {parts} equal parts")
    first = first.filter(pa.array([len(v) == width for v in first], pa.bool_()))
    codebooks = np.stack(np.split(_integers(first) if len(first) else np.zeros((0, width), dtype=np.int64), parts, axis=1))

    others = [f for f in rows.schema.fields if f.name != vector]
    block_type = "rows binary, trees binary"
    blocks = staged(rows.where(F.size(vector) == width).mapInArrow(_to_blocks(vector, parts), block_type), "vector-blocks")
    for _ in range(rounds):
        sums = blocks.select("trees").mapInArrow(_entry_sums(codebooks), "part long, entry long, place long, n long, total long")
        sums = sums.groupBy("part", "entry", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        codebooks = codebooks.copy()
        for r in sums.collect():  # at most parts x entries x components of a part
            codebooks[r.part, r.entry, r.place] = r.total // r.n
    schema = T.StructType([*others, T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])
    return blocks.mapInArrow(_coded(codebooks), schema), codebooks


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components of all entries, in order, as decimal numbers with commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """The code and error of every usable vector of ``embeddings``, and the error of all vectors with its label."""
    coded, codebooks = compressed(read_text_table(spark, root, "embeddings").select("vec_id", "embedding", "label"))
    coded = staged(coded, "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("same_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(codebooks)).alias("codebooks_sha256"), "label"
    )
