"""Document rates that bring a corpus to target shares of good, poor and toxic text.

Membership is soft: a classifier fitted on the labelled table gives each document a
probability for each domain. The expected tokens of a domain are the sum over documents of
rate x tokens x probability. Projected gradient steps on the squared distance to the
targets change every document's rate by its probabilities and cut it off at zero. Each step
is one aggregation to a few sums, which also hold the curvature that scales the step.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exceedance.llm.staging import read_text_table, staged

DOMAINS = ("good", "poor", "toxic")
#: Shares of all expected tokens.
TARGETS = {"good": 0.9, "poor": 0.095, "toxic": 0.005}
#: Labelled documents, in expectation, that the classifier is fitted on.
TRAINING_DOCUMENTS = 10_000
WORD_FEATURES = 1 << 13
#: Steps end when totals are this close to the targets, as a share of all tokens, or stop improving.
TOLERANCE = 1e-6
MOST_STEPS = 25


def _described(docs: DataFrame) -> DataFrame:
    """``docs`` with token count and feature vector: hashed words and marks of poor text."""
    docs = docs.withColumn("__words", F.split(F.lower(F.trim(F.coalesce("text", F.lit("")))), r"\s+"))
    n = F.size("__words")
    text = F.coalesce("text", F.lit(""))
    docs = docs.withColumns(
        {
            "__tokens": F.when(F.trim(text) == "", 0).otherwise(n).cast("long"),
            "__variety": F.size(F.array_distinct("__words")) / n,
            "__marks": F.least(F.regexp_count(text, F.lit(r"[!#$%&*|]+")) / n, F.lit(1.0)),
            "__short": 1 / F.sqrt(n.cast("double")),
        }
    )
    hashed = HashingTF(inputCol="__words", outputCol="__hashed", numFeatures=WORD_FEATURES, binary=True).transform(docs)
    joined = VectorAssembler(inputCols=["__variety", "__marks", "__short", "__hashed"], outputCol="__features")
    return joined.transform(hashed).drop("__words", "__hashed", "__variety", "__marks", "__short")


def with_domains(docs: DataFrame, labels: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> DataFrame | None:
    """``docs`` with ``__tokens`` and ``__domains``, the domain probabilities; null if labels name fewer than two domains.

    ``labels`` has doc_id, quality and toxic (0 or 1); rows with a null are not used.
    """
    domain = F.when(F.col("toxic") == 1, 2.0).when(F.col("quality") == 1, 0.0).otherwise(1.0)
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL AND toxic IS NOT NULL")
    share = min(1.0, training_documents / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000) + 1)
    chosen = chosen.select(F.col("doc_id").alias("__labelled"), domain.alias("__domain"))
    # The chosen labels are bounded by training_documents, two numbers each.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("__labelled"))
    rows = staged(_described(rows).select("__domain", "__features"), "labelled-documents")
    if rows.select("__domain").distinct().count() < 2:
        return None
    model = LogisticRegression(
        featuresCol="__features", labelCol="__domain", probabilityCol="__p", predictionCol="__prediction",
        rawPredictionCol="__raw", family="multinomial", regParam=0.003, maxIter=40,
    ).fit(rows)
    given = vector_to_array("__p")
    padded = F.concat(given, F.array_repeat(F.lit(0.0), len(DOMAINS) - model.numClasses))
    return model.transform(_described(docs)).withColumn("__domains", padded).drop("__features", "__p", "__prediction", "__raw")


def _rate(steps: list[np.ndarray]) -> Column:
    rate = F.lit(1.0)
    for step in steps:
        move = sum((F.col("__domains")[d] * float(step[d]) for d in range(1, len(DOMAINS))), F.col("__domains")[0] * float(step[0]))
        rate = F.greatest(rate - move, F.lit(0.0))
    return rate


def _fit_steps(rows: DataFrame, targets: dict[str, float]) -> list[np.ndarray]:
    """Steps in domain space that bring the expected totals to the targets."""
    k = len(DOMAINS)
    wanted = np.array([targets[d] for d in DOMAINS]) / sum(targets.values())
    p = [F.col("__domains")[i] for i in range(k)]
    total = rows.agg(F.sum("__tokens")).first()[0]
    steps: list[np.ndarray] = []
    best, scale = np.inf, 1.0
    while total and len(steps) <= MOST_STEPS:
        weighed = rows.select("__domains", F.col("__tokens").cast("double").alias("t"), _rate(steps).alias("r"))
        active = F.when(F.col("r") > 0, F.col("t")).otherwise(0.0)
        sums = weighed.agg(
            *[F.sum(F.col("r") * F.col("t") * x) for x in p], *[F.sum(active * x * y) for x in p for y in p]
        ).first()
        gap = np.array(sums[:k]) / total - wanted
        error = float(np.abs(gap).max())
        if error >= best:  # overshot: take half of the last step
            scale /= 2
            if scale < 1e-3:
                return steps[:-1]
            steps[-1] = steps[-1] / 2
            continue
        best, scale = error, 1.0
        if error <= TOLERANCE:
            break
        curvature = np.array(sums[k:]).reshape(k, k) / total
        steps.append(np.linalg.lstsq(curvature, gap, rcond=1e-9)[0])
    return steps


def with_rates(docs: DataFrame, labels: DataFrame, targets: dict[str, float] | None = None, keep_text: bool = True) -> DataFrame:
    """``docs`` with ``tokens``, ``domains`` (probabilities of good, poor, toxic) and ``rate``.

    A rate is how many times a document is expected in the mixture; 0 leaves it out. Columns
    of those names are replaced, all others stay. Null and empty texts have no tokens and
    don't count. With labels of fewer than two domains nothing can be told apart: domains are
    null and every rate is 1.
    """
    docs = docs.drop("tokens", "domains", "rate")
    scored = with_domains(docs, labels)
    if scored is None:
        return docs.select("*", F.lit(None).cast("long").alias("tokens"), F.lit(None).cast("array<double>").alias("domains"), F.lit(1.0).alias("rate"))
    if not keep_text:
        scored = scored.drop("text")
    scored = staged(scored, "domain-probabilities")
    rate = _rate(_fit_steps(scored, targets or TARGETS))
    return scored.withColumns({"rate": rate}).withColumnsRenamed({"__tokens": "tokens", "__domains": "domains"})


def mixing_rates(spark: SparkSession, root: str) -> DataFrame:
    """Rates of all ``documents``, with the classifier fitted on ``labels``."""
    docs = read_text_table(spark, root, "documents")
    rated = with_rates(docs.select("doc_id", "source", "text"), read_text_table(spark, root, "labels"), keep_text=False)
    return rated.select("doc_id", "source", "tokens", "domains", "rate")
