"""Links tool calls in conversations with their results, orders and validates them, and writes canonical JSON.

A call's arguments may use the result of another call of the conversation by
naming it as a string ``"@<call id>"``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.llm.common import materialize, scratch_folder

CALL = ["conv_id", "call_id"]
REFERENCE = '"@([^"\\\\]+)"'


def references(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id`` and ``used``: each other call that a call's arguments name."""
    return calls.select(*CALL, F.explode(F.array_distinct(F.regexp_extract_all("arguments", F.lit(REFERENCE), 1))).alias("used"))


def dependency_order(calls: DataFrame, uses: DataFrame) -> DataFrame:
    """Place every call after the calls whose results it uses, otherwise where it stands.

    Returns ``conv_id, call_id, place, step, in_cycle``; sorted by place, step and
    call id, calls are in topological order.  ``place`` is a call's own position, or that of the
    latest call it waits for; ``step`` orders the calls moved to one place.
    Only calls that stand before something they use are moved, in as many
    rounds as the longest chain of such calls, and a round reads only conversations in which the one
    before moved something.  Calls in a cycle or behind one have no order and are marked ``in_cycle``.
    """
    placed = start = calls.select(
        *CALL, F.coalesce("position", F.lit(-1)).cast("bigint").alias("place"), F.lit(0).cast("bigint").alias("step"), F.lit(False).alias("in_cycle"), F.lit(False).alias("was_moved")
    )
    spark, folder, n_rounds = calls.sparkSession, scratch_folder(calls.sparkSession, "tool-order"), 0
    while True:
        # Whoever uses a call without order has none either, hence the flag comes first.
        used = placed.select("conv_id", F.col("call_id").alias("used"), F.struct("in_cycle", "place", (F.col("step") + 1).alias("step")).alias("after"))
        least = uses.join(used, ["conv_id", "used"]).groupBy(*CALL).agg(F.max("after").alias("after"))
        later = (F.col("after.place") > F.col("place")) | ((F.col("after.place") == F.col("place")) & (F.col("after.step") > F.col("step")))
        moved = materialize(least.join(placed.where("not in_cycle"), CALL).where(F.col("after.in_cycle") | later).select(*CALL, "after"), "tool-moves")
        if moved.isEmpty():
            break
        next_place = placed.join(moved.select("conv_id").distinct(), "conv_id", "left_semi").join(moved, CALL, "left").select(
            *CALL, F.coalesce("after.place", "place").alias("place"), F.coalesce("after.step", "step").alias("step"),
            (F.col("in_cycle") | F.coalesce("after.in_cycle", F.lit(False))).alias("in_cycle"), (F.col("was_moved") | F.col("after").isNotNull()).alias("was_moved"),
        )
        # Every step leads to another moved call.  More steps than moved calls lead back to one, so it waits for itself.
        crowd = next_place.groupBy("conv_id").agg(F.count_if("was_moved").alias("n"))
        next_place.join(crowd, "conv_id").withColumn("in_cycle", F.col("in_cycle") | (F.col("step") > F.col("n"))).drop("n").write.parquet(f"{folder}/round={n_rounds}")
        placed = spark.read.schema(start.schema).parquet(f"{folder}/round={n_rounds}")
        n_rounds += 1
    if n_rounds == 0:
        return start.drop("was_moved")
    # All rounds are read as one table, so the plan does not grow with them.  A conversation stands as its last round left it.
    rounds = spark.read.schema(start.withColumn("round", F.lit(0)).schema).parquet(folder)
    last = rounds.groupBy("conv_id").agg(F.max("round").alias("round"))
    return start.join(last, "conv_id", "left_anti").unionByName(rounds.join(last, ["conv_id", "round"]).drop("round")).drop("was_moved")


def parameters(tools: DataFrame) -> DataFrame:
    """One row per tool: its parameters with type and whether they are required."""
    entry = F.struct(F.col("parameter"), F.struct("type", "required").alias("rule"))
    return tools.where("parameter is not null").distinct().groupBy("name").agg(F.map_from_entries(F.array_sort(F.collect_list(entry))).alias("rules"))


def _type(value) -> F.Column:
    """JSON schema type of a variant value."""
    kind = F.schema_of_variant(value)
    return (
        F.when(kind == "VOID", "null")
        .when(kind == "STRING", "string")
        .when(kind == "BOOLEAN", "boolean")
        .when(kind == "BIGINT", "integer")
        .when(kind.startswith("ARRAY"), "array")
        .when(kind.startswith("OBJECT"), "object")
        .otherwise("number")
    )


def _errors() -> F.Column:
    """What is wrong with the parsed arguments ``given`` under ``rules``, in alphabetical order."""
    none = F.array().cast("array<string>")
    names = F.map_keys("given")
    missing = F.transform(F.filter(F.map_keys("rules"), lambda p: F.col("rules")[p]["required"] & ~F.array_contains(names, p)), lambda p: F.concat(F.lit("missing "), p))
    unknown = F.transform(F.array_except(names, F.map_keys("rules")), lambda p: F.concat(F.lit("unknown "), p))
    rule, value = (lambda p: F.col("rules")[p]["type"]), (lambda p: F.col("given")[p])
    fits = lambda p: (_type(value(p)) == rule(p)) | ((rule(p) == "number") & (_type(value(p)) == "integer"))
    wrong = F.transform(F.filter(F.array_intersect(names, F.map_keys("rules")), lambda p: ~fits(p)), lambda p: F.concat(F.lit("type of "), p))
    return (
        F.when(F.col("rules").isNull(), F.array(F.lit("unknown tool")))
        .when(F.col("given").isNull(), F.array(F.lit("arguments are not an object")))
        .otherwise(F.array_sort(F.concat(F.coalesce(missing, none), F.coalesce(unknown, none), F.coalesce(wrong, none))))
    )


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call or result without call, with its order, errors and canonical JSON.

    ``calls``: ``conv_id, call_id, position, name, arguments`` (JSON text);
    ``results``: ``conv_id, call_id, content``; ``tools``: ``name, parameter, type,
    required``, a row per parameter, or one with a null parameter for a tool without any.
    Other columns are ignored.

    Returns ``conv_id, call_id, place, step`` (see ``dependency_order``), ``status`` (``linked``,
    ``no result``, ``no call``), ``n_calls`` and ``n_results`` (rows with that id),
    ``errors`` and ``json``: keys in alphabetical order, no blanks, numbers in shortest form.  Of
    several calls with one id the first by position, name and arguments counts, of
    several results the smallest text.  Rows without a conversation or
    call id cannot be linked and are left out.
    """
    known = lambda df: df.where(F.col("conv_id").isNotNull() & F.col("call_id").isNotNull())
    first = known(calls).groupBy(*CALL).agg(F.min(F.struct("position", "name", "arguments")).alias("c"), F.count("*").alias("n_calls"))
    single = materialize(first.select(*CALL, "c.*", "n_calls"), "tool-calls")
    answers = known(results).groupBy(*CALL).agg(F.min("content").alias("content"), F.count("*").alias("n_results"))
    uses = materialize(references(single), "tool-uses")
    order = dependency_order(single, uses)
    unresolved = uses.join(single.select("conv_id", F.col("call_id").alias("used")), ["conv_id", "used"], "left_anti").select(*CALL).distinct().withColumn("unresolved", F.lit(True))

    tool_rules = parameters(tools).join(tools.select("name").distinct(), "name", "right").select("name", F.coalesce("rules", F.from_json(F.lit("{}"), "map<string,struct<type:string,required:boolean>>")).alias("rules"))
    parsed = F.try_parse_json("arguments")
    checked = (
        single.join(order, CALL).join(unresolved, CALL, "left").join(tool_rules, "name", "left")
        .withColumn("parsed", parsed)
        .withColumn("given", F.expr("try_cast(parsed as map<string, variant>)"))
        .withColumn("errors", _errors())
        .withColumn("errors", F.concat("errors", F.when(F.col("unresolved"), F.array(F.lit("uses an unknown call"))).otherwise(F.array()), F.when(F.col("in_cycle"), F.array(F.lit("waits for itself"))).otherwise(F.array())))
    )
    joined = checked.join(answers, CALL, "full")
    status = F.when(F.col("n_calls").isNull(), "no call").when(F.col("n_results").isNull(), "no result").otherwise("linked")
    # Fields stand in alphabetical order; variants keep their keys sorted at every level.
    record = F.to_json(F.struct(F.col("parsed").alias("arguments"), F.col("call_id").alias("id"), "name", F.col("content").alias("result")))
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return joined.select(*CALL, "place", "step", status.alias("status"), count("n_calls"), count("n_results"), F.coalesce("errors", F.array().cast("array<string>")).alias("errors"), record.alias("json"))
