"""Document fingerprints: Merkle trees over sections, paragraphs and short pieces.

Sections end at blank lines and paragraphs at line ends; a paragraph is cut at sentence
ends, or after 64 characters. Each node is a digest of the nodes below it. A fingerprint
starts with the root, so equal roots mean equal texts. The branches follow: sections between
``|``, paragraphs between ``.``, sixteen hex digits for each piece; they are all that the root
is made of, so anyone can check it. Two fingerprints are compared
from the top: equal branches are done with, and those that differ lead to the edits.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from exceedance.llm.staging import read_text_table, staged
from exceedance.session import ship_package

_PIECES = re.compile(r"[^.!?]{1,64}[.!?]*|[.!?]+")
#: Hex digits of a piece.
DIGITS = 16
#: Documents are put in order within ranges of ids that hold about so many of them.
DOCUMENTS_PER_BLOCK = 4096


def root_of(branches: str) -> str:
    """The root over serialised branches: digests of pieces, then paragraphs, then sections."""
    sections = []
    for section in branches.split("|"):
        paragraphs = b"".join([hashlib.md5(p.encode()).digest() for p in section.split(".")])
        sections.append(hashlib.md5(paragraphs).digest())
    return hashlib.sha256(b"".join(sections)).hexdigest()[:32]


def fingerprint(text: str) -> str:
    """The serialised tree of a text."""
    sections = []
    for section in text.split("\n\n"):
        sections.append(".".join(["".join([xxhash.xxh3_64_hexdigest(p) for p in _PIECES.findall(line)]) for line in section.split("\n")]))
    branches = "|".join(sections)
    return root_of(branches) + ":" + branches


def _unshared(a: list[str], b: list[str]) -> tuple[list[str], list[str]]:
    """What is left of two lists of branches when equal ones are paired off."""
    x, y = Counter(a), Counter(b)
    return list((x - y).elements()), list((y - x).elements())


def _pieces(paragraphs: list[str]) -> list[str]:
    return [p[i : i + DIGITS] for p in paragraphs for i in range(0, len(p), DIGITS)]


def likeness(a: str, b: str) -> float:
    """Share of pieces that two fingerprints have in common, from 0 to 1; 1 only if equal."""
    if a == b:
        return 1.0
    left, right = a[33:].split("|"), b[33:].split("|")
    total = sum(len(s) - s.count(".") for s in left + right) // DIGITS
    left, right = _unshared(left, right)
    left, right = _unshared([p for s in left for p in s.split(".")], [p for s in right for p in s.split(".")])
    left, right = _unshared(_pieces(left), _pieces(right))
    return min(1 - (len(left) + len(right)) / total, 1 - 1e-9) if total else 0.0


def edited_paragraphs(a: str, b: str) -> list[tuple[int, int]]:
    """(section, paragraph) numbers, from 0, of ``b`` that ``a`` lacks, found down differing branches."""
    sections = set(a[33:].split("|"))
    paragraphs = {p for s in sections for p in s.split(".")}
    return [
        (i, j)
        for i, section in enumerate(b[33:].split("|"))
        if section not in sections
        for j, paragraph in enumerate(section.split("."))
        if paragraph not in paragraphs
    ]


_COMPARED = (
    "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
)


def _compared(texts: pd.Series, following: pd.Series) -> pd.DataFrame:
    rows = []
    for text, after in zip(texts, following, strict=True):
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        own, changed = fingerprint(text), fingerprint(edited)
        digest = hashlib.sha256(edited.encode()).hexdigest()
        rows.append((len(text), digest, own, changed, likeness(own, changed), likeness(own, fingerprint(after))))
    return pd.DataFrame(rows, columns=["n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def with_next_text(docs: DataFrame) -> DataFrame:
    """(doc_id, text, next_text) where the next document has the next smaller id; after the last comes the first.

    Ids are ordered within blocks, ranges of ids that are as wide as the ids are sparse, and only
    one row per block takes part in the order of the blocks. Null texts count as empty. Documents without an id come last;
    equal ids are ordered by text.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    ids = rows.agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"), F.count("doc_id").alias("n")).first()
    width = max(1.0, ((ids["most"] or 0) - (ids["least"] or 0) + 1) * DOCUMENTS_PER_BLOCK / max(1, ids["n"]))
    block = F.coalesce(F.floor(F.col("doc_id") / width), F.lit(-(2**63))).cast("long")
    rows = rows.withColumn("block", block)
    # The last row of a block goes on with the first of the next. The list of first ids is
    # written, so its size is known and Spark broadcasts it only if it is small; texts are
    # then shuffled once.
    down = W.orderBy(F.desc("block"))
    firsts = rows.groupBy("block").agg(F.max("doc_id").alias("first_id"))
    before = F.coalesce(F.lag("block").over(down), F.min("block").over(W.partitionBy()))
    firsts = staged(firsts.select("first_id", before.alias("before")), "first-ids")
    first_texts = (
        rows.join(firsts, F.col("doc_id").eqNullSafe(F.col("first_id")))
        .groupBy(F.col("before").alias("block"))
        .agg(F.min("text").alias("first_text"))
    )
    within = W.partitionBy("block").orderBy(F.desc_nulls_last("doc_id"), "text")
    return (
        rows.withColumn("following", F.lead("text").over(within))
        .join(first_texts, "block", "left")
        .select("doc_id", "text", F.coalesce("following", "first_text").alias("next_text"))
    )


def fingerprint_report(docs: DataFrame) -> DataFrame:
    """Per document: its fingerprint, that of an edited text, and how alike they and the next document's are.

    The edited text has its second half replaced by the beginning of the next document.
    """
    ship_package(docs.sparkSession)
    compared = F.pandas_udf(_compared, _COMPARED)
    return with_next_text(docs).select("doc_id", compared("text", "next_text").alias("x")).select("doc_id", "x.*")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all ``documents``."""
    return fingerprint_report(read_text_table(spark, root, "documents"))
