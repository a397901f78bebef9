"""Language identification by fusing evidence in log space.

A document's score for a language adds up

* the log likelihood of its text under a naive Bayes model of letter trigrams,
* how often the language it declares is declared by texts of each language,
* the prior of its host. Hosts with few documents are drawn towards the prior of their
  address suffix, and suffixes towards that of all documents.

The trigram model is fitted on a bounded sample of the documents that declare each language,
so a language is known however small its share is. Declarations,
hosts and suffixes are counted over all documents by grouped aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exceedance.llm.staging import read_text_table, staged
from exceedance.session import ship_package

#: Documents, in expectation, that the trigram model is fitted on.
TRAINING_DOCUMENTS = 20_000
#: Documents, in expectation, that each language adds to it at least, if it has so many.
TRAINING_PER_LANGUAGE = 200
BUCKET_BITS = 14
#: A language is declared by at least so many documents, or by this share if that is fewer.
LEAST_DOCUMENTS = 10
LEAST_SHARE = 0.01
#: Most that a text may count against a language, in nats.
TEXT_LIMIT = 20.0
#: Documents that a host or suffix borrows from the level above.
BORROWED = 50.0
#: Documents are rejected when no language reaches this posterior.
LEAST_POSTERIOR = 0.5

#: ASCII letters in lower case; other ASCII bytes become spaces, all other bytes stay.
_LETTERS = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalpha() else b if b >= 128 else 32 for b in range(256))


def trigram_counts(text: bytes | None) -> np.ndarray:
    """Hashed counts of the trigrams over letters and single spaces of a UTF-8 text."""
    words = text.translate(_LETTERS).split() if text else []
    b = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.uint32)
    code = (b[:-2] << np.uint32(16)) | (b[1:-1] << np.uint32(8)) | b[2:]
    return np.bincount((code * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS), minlength=1 << BUCKET_BITS)


def _count_by_declaration(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for language, texts in batch.groupby("declared")["text"]:
            counts = sum(trigram_counts(t) for t in texts)
            used = np.flatnonzero(counts)
            yield pd.DataFrame({"language": language, "bucket": used, "n": counts[used]})


def fit_trigrams(docs: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> tuple[list[str], np.ndarray]:
    """Languages, and their log trigram probabilities as one row each.

    ``docs`` has ``doc_id``, ``declared`` and ``text``. The sample is taken by a hash of text
    and doc_id, so it is the same on every run and copies of one text are not taken or left
    together.
    """
    share = training_documents / max(1, docs.count())
    usable = docs.where("declared IS NOT NULL AND text IS NOT NULL")
    declared = usable.groupBy("declared").count()
    least = min(LEAST_DOCUMENTS, LEAST_SHARE * (declared.agg(F.sum("count")).first()[0] or 0))
    found = {r["declared"]: r["count"] for r in declared.where(F.col("count") >= least).collect()}
    languages = sorted(found)
    if not languages:
        return [], np.zeros((0, 1 << BUCKET_BITS))
    shares = {x: min(1.0, max(share, TRAINING_PER_LANGUAGE / n)) for x, n in found.items()}
    below = F.create_map(*[F.lit(v) for x in languages for v in (x, int(shares[x] * 1_000_000) + 1)])
    counts = (
        usable.where(F.pmod(F.xxhash64("text", "doc_id"), F.lit(1_000_000)) < below[F.col("declared")])
        .select("declared", "text")
        .mapInPandas(_count_by_declaration, "language string, bucket long, n long")
        .groupBy("language", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    table = np.full((len(languages), 1 << BUCKET_BITS), 0.1)
    table[np.searchsorted(languages, counts["language"]), counts["bucket"].astype(int)] += counts["n"]
    return languages, np.log(table / table.sum(axis=1, keepdims=True))


def _text_scores(shared) -> Column:
    @F.pandas_udf("array<double>")
    def score(texts: pd.Series) -> pd.Series:
        model = shared.value

        def one(text: bytes | None) -> np.ndarray:
            # Each letter takes part in three trigrams, so their evidence counts a third.
            total = model @ trigram_counts(text) / 3
            return np.maximum(total - total.max(), -TEXT_LIMIT)

        return texts.map(one)

    return score


def _softmax(scores: Column) -> Column:
    powers = F.transform(scores, lambda x: F.exp(x - F.array_max(scores)))
    total = F.aggregate(powers, F.lit(0.0), lambda a, b: a + b)
    return F.transform(powers, lambda x: x / total)


def _sums(n: int) -> Column:
    return F.array(*[F.sum(F.col("belief")[i]) for i in range(n)])


def _drawn(sums: str, rows: str, towards: Column) -> Column:
    return F.zip_with(sums, towards, lambda s, p: (s + BORROWED * p) / (F.col(rows) + BORROWED))


def language_code(declared: Column) -> Column:
    """The language of a declaration such as ``EN``, ``en-US`` or ``en_GB.UTF-8``: ``en``. Blank ones are null."""
    return F.nullif(F.lower(F.regexp_extract(declared, r"^\s*([^\s_.@-]+)", 1)), F.lit(""))


def page_texts(pages: DataFrame) -> DataFrame:
    """Web pages (page_id, url, html) as documents: text without markup, the declared markup language and the host.

    Hosts come in lower case, without user and port. Missing parts are null.
    """
    host = F.lower(F.regexp_extract("url", r"://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    text = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
    lang = F.regexp_extract("html", r"(?is)<html\b[^>]*?\slang\s*=\s*[\"']?([^\"'\s>]+)", 1)
    return pages.select(
        F.col("page_id").alias("doc_id"), text.alias("text"), F.nullif(lang, F.lit("")).alias("lang"), F.nullif(host, F.lit("")).alias("source")
    )


def identify_languages(docs: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Per document: doc_id, language, posterior, declared and kept.

    ``docs`` has ``doc_id``, ``text``, ``lang`` (the declared language) and ``source`` (the
    host); other columns are ignored. Declarations that differ in case or region are one
    language. A missing declaration or host gives no evidence, and
    an empty text leaves the decision to the others. Ties go to the first language in
    alphabetical order. Without any declared document there is no language to choose:
    language and posterior are null and every document is kept.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(
        "doc_id", language_code(F.col("lang")).alias("declared"), F.col("source").alias("host"), F.col("text").cast("binary").alias("text")
    )
    languages, model = fit_trigrams(rows, training_documents)
    if not languages:
        return rows.select("doc_id", F.lit(None).cast("string").alias("language"), F.lit(None).cast("double").alias("posterior"), "declared", F.lit(True).alias("kept"))
    n = len(languages)
    score = _text_scores(spark.sparkContext.broadcast(model))
    suffix = F.when(F.contains("host", F.lit(".")), F.substring_index("host", ".", -1))
    read = staged(rows.select("doc_id", "declared", "host", score("text").alias("scores")), "text-scores")
    read = read.withColumn("belief", _softmax(F.col("scores")))

    totals = read.agg(_sums(n).alias("sums"), F.count("*").alias("rows")).first()
    overall = [(s + 1.0) / (totals["rows"] + n) for s in totals["sums"] or [0.0] * n]
    everywhere = F.array(*map(F.lit, overall))
    hosts = read.where("host IS NOT NULL").groupBy("host").agg(_sums(n).alias("sums"), F.count("*").alias("rows"))
    hosts = hosts.withColumn("suffix", suffix)
    suffixes = (
        hosts.where("suffix IS NOT NULL")
        .groupBy("suffix")
        .agg(F.array(*[F.sum(F.col("sums")[i]) for i in range(n)]).alias("sums"), F.sum("rows").alias("rows"))
        .select("suffix", _drawn("sums", "rows", everywhere).alias("above"))
    )
    priors = hosts.join(suffixes, "suffix", "left").select(
        "host", _drawn("sums", "rows", F.coalesce("above", everywhere)).alias("prior")
    )
    # How likely texts of each language are to declare this value.
    declarations = (
        read.where("declared IS NOT NULL")
        .groupBy("declared")
        .agg(_sums(n).alias("sums"))
        .select("declared", F.zip_with("sums", everywhere, lambda s, p: (s + p) / (p * totals["rows"] + 1.0)).alias("declares"))
    )
    def logs(given: str, other: Column) -> Column:
        return F.transform(F.coalesce(given, other), lambda p: F.log(p))

    fused = F.zip_with(
        F.zip_with("scores", logs("prior", everywhere), lambda a, b: a + b),
        logs("declares", F.array_repeat(F.lit(1.0), n)),
        lambda a, b: a + b,
    )
    best = F.array_max("posteriors")
    return (
        read.join(priors, "host", "left")
        .join(declarations, "declared", "left")
        .withColumn("posteriors", _softmax(fused))
        .select(
            "doc_id",
            F.array(*map(F.lit, languages))[F.array_position("posteriors", best).cast("int") - 1].alias("language"),
            best.alias("posterior"),
            "declared",
            (best >= LEAST_POSTERIOR).alias("kept"),
        )
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every row of ``documents``."""
    return identify_languages(read_text_table(spark, root, "documents"))


def with_known_language(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents whose language cannot be told, columns unchanged.

    Rows without a doc_id stay.
    """
    rejected = staged(identify_languages(docs).where("NOT kept").select(F.col("doc_id").alias("__rejected")), "rejected")
    return docs.join(rejected, docs["doc_id"] == rejected["__rejected"], "left_anti")
