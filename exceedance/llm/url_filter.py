"""Allow and block rules for web addresses, behind a blocked Bloom filter.

A rule is a canonical address without scheme, like ``example.com/en/``. It fits its host
and all subdomains where the path starts with the rule's path; the longest fitting rule
wins. For each distinct page address the few prefixes that could be rules are tested
against a Bloom filter of the listed rules. Each rule sets four bits of one 64-bit block, so
a test reads one block. What passes is joined exactly with the rules, which removes the
filter's false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exceedance.llm.bloom import possible_members
from exceedance.llm.staging import read_text_table

#: Rule and verdict.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
UNLISTED = "allow"


def _lower_ascii(c: Column) -> Column:
    return F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def with_address(pages: DataFrame) -> DataFrame:
    """``pages`` with ``host`` and ``path`` of ``url``, both empty for null or without ``://``."""
    at = F.instr("url", "://")
    rest = F.when(at > 0, F.substring(F.col("url"), at + 3, F.length("url"))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return pages.withColumns(
        {
            "host": _lower_ascii(F.regexp_extract(rest, "^[^/?#]*", 0)),
            "path": F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1),
        }
    )


def judge_pages(pages: DataFrame, rules: DataFrame, unlisted: str = UNLISTED) -> DataFrame:
    """``pages`` with host, path, the deciding ``rule`` (or null) and ``verdict``.

    ``pages`` has ``url``; columns named like the new ones are replaced, all others stay.
    ``rules`` has ``rule`` and ``verdict``; of a rule listed twice the alphabetically first
    verdict counts. Pages that no rule fits get ``unlisted``.
    """
    rules = rules.where("rule IS NOT NULL").groupBy("rule").agg(F.min("verdict").alias("verdict"))
    slash = F.instr("rule", "/")
    shaped = rules.select(
        F.size(F.split(F.substring(F.col("rule"), F.lit(1), slash - 1), r"\.")).alias("labels"),
        (F.length("rule") - slash + 1).alias("length"),
    )
    # A list has few combinations of host depth and path length, however long it is.
    shapes = shaped.distinct().collect()
    pages = with_address(pages.drop("rule", "verdict"))
    if not shapes:
        return pages.select("*", F.lit(None).cast("string").alias("rule"), F.lit(unlisted).alias("verdict"))
    prefixes = F.array(*[F.concat(F.substring_index("host", ".", -s["labels"]), F.substring("path", 1, s["length"])) for s in shapes])
    possible = (
        pages.select("host", "path")
        .distinct()
        .select("host", "path", F.explode(F.array_distinct(prefixes)).alias("rule"))
    )
    decided = (
        possible_members(possible, rules, "rule")
        .join(rules, "rule")
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("rule").alias("length"), "rule", "verdict")).alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )
    judged = pages.join(decided, ["host", "path"], "left")
    return judged.withColumn("verdict", F.coalesce("verdict", F.lit(unlisted)))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts on all ``pages`` under ``RULES``."""
    rules = spark.range(1).select(F.explode(F.create_map(*[F.lit(x) for pair in RULES.items() for x in pair])).alias("rule", "verdict"))
    return judge_pages(read_text_table(spark, root, "pages").select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")
