"""Token totals by source, language and tokenizer, kept up to date by signed changes.

An inserted document adds its counts, a deleted one takes them away, and a revised one does
both. A batch of changes is summed by group and published under its batch id in one rename.
A batch that is already published is skipped, so a repeated or restarted job never counts
twice, and a stop part-way leaves nothing visible. Totals are the sums over published batches.
"""

from __future__ import annotations

import base64
import os
import uuid

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exceedance.llm.staging import read_text_table
from exceedance.session import ship_package, work_dir
from exceedance.sources.store import exists, write_pointer

#: How byte-level BPE splits a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
GROUP = ["source", "lang", "tokenizer"]

_encodings: dict[str, tiktoken.Encoding] = {}


def _encoding(name: str, ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content, built once per Python worker."""
    if name not in _encodings:
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        _encodings[name] = tiktoken.Encoding(name, pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})
    return _encodings[name]


def counted(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id``, ``source``, ``lang``, ``tokenizer`` and ``tokens`` of each document.

    The tokenizer's version is its file name. Null and empty texts have no tokens.
    """
    spark = docs.sparkSession
    ship_package(spark)
    name = os.path.basename(rank_file)
    with open(rank_file, "rb") as f:  # a vocabulary has a fixed size, about a megabyte
        shared = spark.sparkContext.broadcast(f.read())

    def count(texts: pd.Series) -> pd.Series:
        encoding = _encoding(name, shared.value)
        return texts.map(lambda t: len(encoding.encode_ordinary(t)) if t else 0).astype("int64")

    tokens = F.pandas_udf(count, "long")("text")
    return docs.select("doc_id", "source", "lang", F.lit(name).alias("tokenizer"), tokens.alias("tokens"))


def signed_changes(inserted: DataFrame | None = None, deleted: DataFrame | None = None) -> DataFrame:
    """Counted documents as rows of +1 or -1 document and as many tokens.

    A revised document stands in both: as it was in ``deleted``, as it is in ``inserted``.
    """
    parts = [
        rows.select(*GROUP, F.lit(sign).cast("long").alias("documents"), (F.col("tokens") * sign).alias("tokens"))
        for rows, sign in ((inserted, 1), (deleted, -1))
        if rows is not None
    ]
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def commit_batch(store: str, batch_id: str, changes: DataFrame) -> bool:
    """Publish the sums of a batch once; false if the batch was there already."""
    spark = changes.sparkSession
    if exists(spark, f"{store}/published/{batch_id}"):
        return False
    rollup = f"{store}/rollups/{batch_id}-{uuid.uuid4().hex}"
    changes.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).write.parquet(rollup)
    write_pointer(spark, f"{store}/published", rollup, batch_id)
    return True


def totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens by group over all published batches; groups without documents go."""
    rollups = [r["value"] for r in spark.read.text(f"{store}/published").collect()]
    return (
        spark.read.parquet(*rollups)
        .groupBy(*GROUP)
        .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        .where("documents <> 0 OR tokens <> 0")
    )


def token_totals(spark: SparkSession, root: str, rank_file: str | None = None) -> DataFrame:
    """Totals after all ``documents`` have been inserted into a new store.

    ``rank_file`` defaults to the multilingual vocabulary in the folder that TOKENIZER_DIR names.
    """
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    store = work_dir(spark, "token-counts")
    commit_batch(store, "documents", signed_changes(counted(read_text_table(spark, root, "documents"), rank_file)))
    return totals(spark, store)
