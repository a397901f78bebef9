"""Tool calls of conversations: linked to their results, ordered, checked and serialised.

Calls and results are joined by conversation and call identifier, as many logs number the
calls of each conversation anew. A call may use the result of another; its
step is its place in that chain, found by pointer jumping, so a chain of a million calls
takes twenty joins. Arguments are checked against the tool's schema, and each call becomes
one line of canonical JSON: compact, with sorted keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exceedance.session import checkpoint_root


def _key(call_id: str) -> Column:
    """A call within its conversation. Unlike columns, fields of a struct also match if both are null."""
    return F.when(F.col(call_id).isNotNull(), F.struct("conv_id", F.col(call_id).alias("call_id")))


def _steps(calls: DataFrame) -> DataFrame:
    """(call, step): 0 for calls that need no other, null for calls that wait for each other."""
    known = calls.select(F.col("call").alias("after"))
    links = calls.join(known, "after", "left_semi").select("call", F.col("after").alias("up"))
    links = links.withColumn("step", F.lit(1).cast("long")).checkpoint()
    # Each round doubles the distance that a link spans; a link still open after that runs in a circle.
    for _ in range(links.count().bit_length()):
        above = links.select(F.col("call").alias("up"), F.col("up").alias("further"), F.col("step").alias("more"))
        links = (
            links.join(above, "up", "left")
            .select("call", F.col("further").alias("up"), (F.col("step") + F.coalesce("more", F.lit(0))).alias("step"))
            .checkpoint()
        )
        if links.where("up IS NOT NULL").isEmpty():
            break
    return links.select("call", F.when(F.col("up").isNull(), F.col("step")).alias("step"), F.lit(True).alias("linked"))


def _fits(value: Column, kind: Column) -> Column:
    """Whether a JSON value has the type that a schema names."""
    found = F.schema_of_variant(value)
    return (
        F.when(kind == "string", found == "STRING")
        .when(kind == "integer", found == "BIGINT")
        .when(kind == "number", found.rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)"))
        .when(kind == "boolean", found == "BOOLEAN")
        .when(kind == "array", found.startswith("ARRAY"))
        .when(kind == "object", found.startswith("OBJECT"))
        .otherwise(False)
    )


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call, and one per result that no call asked for.

    ``calls``: conv_id, call_id, name, arguments (JSON text), after (a call_id or null).
    ``results``: conv_id, call_id, content. ``tools``: name, argument, type, required.
    Other columns are ignored.

    Returns conv_id, call_id, step, status and json. Status is the first that applies of
    ``no call``, ``circular``, ``unknown tool``, ``invalid arguments``, ``unanswered`` and
    ``ok``. Of rows that repeat a call_id within a conversation the smallest counts;
    rows without one can't be linked and go. ``after`` without such a call in the
    conversation is ignored.
    """
    checkpoint_root(calls.sparkSession)
    first = F.min(F.struct("name", "arguments", "after")).alias("x")
    calls = calls.where("call_id IS NOT NULL").groupBy("conv_id", "call_id").agg(first).select("conv_id", "call_id", "x.*")
    calls = calls.withColumns({"call": _key("call_id"), "after": _key("after")}).checkpoint()
    answers = results.where("call_id IS NOT NULL").groupBy("conv_id", "call_id").agg(F.min(F.struct("content")).alias("answer"))
    answers = answers.select(_key("call_id").alias("call"), "answer")
    schemas = tools.groupBy("name").agg(F.collect_list(F.struct("argument", "type", "required")).alias("schema"))

    given = F.from_json("arguments", "map<string,variant>")
    wrong = F.exists(
        "schema",
        lambda a: F.when(F.map_contains_key("given", a["argument"]), ~_fits(F.col("given")[a["argument"]], a["type"])).otherwise(a["required"]),
    )
    extra = F.size(F.array_except(F.map_keys("given"), F.transform("schema", lambda a: a["argument"]))) > 0
    parsed = F.try_parse_json("arguments")
    status = (
        F.when(F.col("linked") & F.col("step").isNull(), "circular")
        .when(F.col("schema").isNull(), "unknown tool")
        .when(parsed.isNull() | F.col("given").isNull() | wrong | extra, "invalid arguments")
        .when(F.col("answer").isNull(), "unanswered")
        .otherwise("ok")
    )
    line = F.to_json(F.struct(parsed.alias("arguments"), "call_id", "name", F.col("answer.content").alias("result")))
    linked = (
        calls.join(answers, "call", "left")
        .join(_steps(calls), "call", "left")
        .join(schemas, "name", "left")
        .withColumn("given", given)
        .select("conv_id", "call_id", F.when(F.col("linked"), F.col("step")).otherwise(0).alias("step"), status.alias("status"), line.alias("json"))
    )
    stray = answers.join(calls, "call", "left_anti").select(
        "call.conv_id",
        "call.call_id",
        F.lit(None).cast("long").alias("step"),
        F.lit("no call").alias("status"),
        F.to_json(F.struct("call.call_id", F.col("answer.content").alias("result"))).alias("json"),
    )
    return linked.unionByName(stray)
