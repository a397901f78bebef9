"""Licence notices in documents, by a positional index of rare words.

Four phrases always label a document. Longer notices are kept as templates in a small
index from word to template and position. A template whose key phrase is in a document is
looked up by those of its words there that are rarest over all documents. Positions that
agree on where the template would start add up, and the template labels the document if
enough of its rare words align. Each template has its own words, so notices in one document
do not displace each other.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exceedance.llm.staging import read_text_table, staged

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Label, key phrase and notice, in normalised words.
TEMPLATES = [
    ("apache", "apache license", "licensed under the apache license version 2 0"),
    ("gpl", "gnu general public license", "licensed under the gnu general public license version 3"),
    ("gpl", "gnu general public license", "redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "gnu lesser general public license", "under the terms of the gnu lesser general public license"),
    ("mit", "mit license", "released under the mit license"),
    ("mit", "permission is hereby granted", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("bsd", "redistribution and use", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("mpl", "mozilla public license", "subject to the terms of the mozilla public license v 2 0"),
    ("cc-by", "creative commons attribution", "licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    ("cc0", "cc0", "released under cc0 1 0 universal public domain dedication"),
]
#: Rare words that a template is looked up by in a document.
LOOKED_UP = 8
#: What a word counts at least, so that notices in most documents are still found.
LEAST_WEIGHT = 0.1
LEAST_SCORE = 0.6

_APART = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_PHRASE = f" (?:{'|'.join(PHRASES)})(?= )"


def _normal(text: str) -> Column:
    """The lower-case words of a text with one space before each and one at the end."""
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), _APART, " ")), F.lit(" "))


def _spaces(c: Column) -> Column:
    return (F.length(c) - F.length(F.replace(c, F.lit(" "), F.lit("")))).cast("long")


def word_rarity(docs: DataFrame) -> dict[str, float]:
    """Inverse document frequency of every template word over all documents, and ``LEAST_WEIGHT`` at least."""
    words = sorted({w for _, _, notice in TEMPLATES for w in notice.split()})
    held = F.array_intersect(F.split(_normal("text"), " "), F.array(*map(F.lit, words)))
    # Two numbers per template word, however many documents there are.
    counts = docs.select(F.explode(F.concat(held, F.array(F.lit("")))).alias("word")).groupBy("word").count().collect()
    found = {r["word"]: r["count"] for r in counts}
    return {w: max(LEAST_WEIGHT, math.log((found.get("", 0) + 1) / (found.get(w, 0) + 1))) for w in words}


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Per document: word count, phrase places, labels of both kinds, and the best template's score.

    ``docs`` has ``doc_id`` and ``text``. Null and empty texts have no words, no labels and a
    score of 0.
    """
    idf = word_rarity(docs)
    read = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), _normal("text").alias("normal"))
    places = F.regexp_count("normal", F.lit(_PHRASE))
    pieces = F.split("normal", _PHRASE, -1)
    phrase = F.element_at(F.regexp_extract_all("normal", F.lit(_PHRASE), F.lit(0)), -1)
    n_words = F.when(F.trim("normal") == "", 0).otherwise(_spaces(F.col("normal")) - 1).cast("long")
    words = F.split(F.ltrim("normal"), " ")

    def sought(i: int, notice: str) -> Column:
        rare = [F.lit(w) for w in sorted(set(notice.split()), key=lambda w: (-idf[w], w))]
        # array_intersect keeps the order of its first argument: rarest first.
        chosen = F.slice(F.array_intersect(F.array(*rare), words), 1, LOOKED_UP)
        return F.struct(F.lit(i).alias("template"), chosen.alias("words"))

    verified = F.array_compact(
        F.array(*[F.when(F.contains("normal", F.lit(f" {key} ")), sought(i, notice)) for i, (_, key, notice) in enumerate(TEMPLATES)])
    )
    placed = F.filter(
        F.transform(words, lambda w, i: F.struct(w.alias("word"), i.alias("at"))),
        lambda x: F.exists("verified", lambda v: F.array_contains(v["words"], x["word"])),
    )
    read = staged(
        read.withColumns({"verified": verified, "places": places}).select(
            "doc_id",
            "row",
            n_words.alias("n_words"),
            F.col("places").cast("long").alias("n_base"),
            F.when(F.col("places") > 0, _spaces(pieces[0])).alias("first_word"),
            F.when(F.col("places") > 0, n_words - (_spaces(F.element_at(pieces, -1)) - 1) - _spaces(phrase)).alias("last_word"),
            F.array_compact(F.array(*[F.when(F.contains("normal", F.lit(f" {p} ")), F.lit(x)) for p, x in PHRASES.items()])).alias("base"),
            F.when(F.size("verified") > 0, placed).alias("placed"),
            "verified",
        ),
        "licence-words",
    )
    aligned = _aligned(read, idf)
    none = F.array().cast("array<string>")
    return read.join(aligned, "row", "left").select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        F.array_join(F.array_sort("base"), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", F.coalesce("more", none))), ",").alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def _aligned(read: DataFrame, idf: dict[str, float]) -> DataFrame:
    """(row, more, score): labels of the templates that align with a document, and the best share."""
    postings = []
    for i, (label, _, notice) in enumerate(TEMPLATES):
        top = sum(sorted((idf[w] for w in set(notice.split())), reverse=True)[:LOOKED_UP])
        postings += [(w, i, label, at, idf[w] / top) for at, w in enumerate(notice.split())]
    index = F.array(*[F.struct(*map(F.lit, p)) for p in postings]).cast(
        "array<struct<word:string,template:int,label:string,position:int,share:double>>"
    )
    # The index has one row per template word.
    table = F.broadcast(read.sparkSession.range(1).select(F.inline(index)))
    return (
        read.where(F.size("verified") > 0)
        .select("row", "placed", F.explode("verified").alias("v"))
        .select("row", "v.template", "v.words", F.explode("placed").alias("x"))
        .where(F.array_contains("words", F.col("x.word")))
        .select("row", "template", "x.word", "x.at")
        .join(table, ["template", "word"])
        .groupBy("row", "template", "label", (F.col("at") - F.col("position")).alias("start"))
        .agg(F.least(F.sum("share"), F.lit(1.0)).alias("score"))
        .where(F.col("score") >= LEAST_SCORE)
        .groupBy("row")
        .agg(F.collect_set("label").alias("more"), F.max("score").alias("score"))
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in all ``documents``."""
    return scan_licenses(read_text_table(spark, root, "documents"))
