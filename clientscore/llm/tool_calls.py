"""Conversations with tool calls as canonical JSON.

Results are joined to their calls by identifier; logs may use an identifier again, so a result belongs
to the latest call before it. A call can use the result of another one by naming
it as "@identifier" in an argument; such a call comes after it, whatever order the log has.
Arguments are checked against the parameters that the tool declares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientscore.llm.tables import keep

#: JSON types by the start of Spark's name for the type of a value.
TYPES = {"STRING": "string", "BIGINT": "integer", "DECIMAL": "number", "DOUBLE": "number", "BOOLEAN": "boolean", "ARRAY": "array", "OBJECT": "object"}


def link_results(messages: DataFrame) -> DataFrame:
    """A row for each tool call and each result: conv_id, turn, at, call_id, is_result, name, arguments, text,
    result and unlinked.

    A call takes the first result that follows it before its identifier is used again. Calls without
    identifier, and results that no call takes, are `unlinked`.
    """
    none = F.lit(None).cast("string")
    calls = messages.select("conv_id", "turn", F.posexplode("tool_calls").alias("at", "c")).where("c IS NOT NULL").select(
        "conv_id", "turn", "at", F.col("c.id").alias("call_id"), F.lit(False).alias("is_result"), "c.name", "c.arguments", none.alias("text")
    )
    results = messages.where("role = 'tool'").select(
        "conv_id", "turn", F.lit(0).alias("at"), F.col("tool_call_id").alias("call_id"), F.lit(True).alias("is_result"),
        none.alias("name"), none.alias("arguments"), "text",
    )
    log = Window.partitionBy("conv_id", "call_id").orderBy(F.asc_nulls_last("turn"), "is_result", "at", "name", "arguments", "text")
    known = F.col("call_id").isNotNull()
    answer = F.when(known & ~F.col("is_result") & F.lead("is_result").over(log), F.lead("text").over(log))
    taken = known & (~F.col("is_result") | F.coalesce(~F.lag("is_result").over(log), F.lit(False)))
    return calls.unionByName(results).select("*", answer.alias("result"), (~taken).alias("unlinked"))


def checked_calls(calls: DataFrame, tools: DataFrame) -> DataFrame:
    """Adds `valid` to calls, whether the arguments suit the tool, and makes `arguments` canonical JSON.

    Arguments that are no JSON object become NULL.
    """
    entry = F.struct("parameter", F.struct("type", "required"))
    declared = tools.groupBy("name").agg(F.map_from_entries(F.collect_set(entry)).alias("declared"))
    value = F.try_parse_json("arguments")
    value = F.when(F.schema_of_variant(value).startswith("OBJECT"), value)
    kind = lambda v: F.coalesce(*[F.when(F.schema_of_variant(v).startswith(k), F.lit(t)) for k, t in TYPES.items()], F.lit("null"))
    given = F.transform_values(value.cast("map<string,variant>"), lambda k, v: kind(v))
    linked = calls.join(declared, "name", "left").withColumn("given", given).withColumn("arguments", F.to_json(value))
    fits = F.forall(
        F.map_entries("given"),
        lambda e: F.coalesce(
            (F.col("declared")[e["key"]]["type"] == e["value"])
            | ((F.col("declared")[e["key"]]["type"] == "number") & (e["value"] == "integer")),
            F.lit(False),
        ),
    )
    complete = F.forall(F.map_entries("declared"), lambda e: ~e["value"]["required"] | F.map_contains_key("given", e["key"]))
    return linked.select(*calls.columns, F.coalesce(fits & complete, F.lit(False)).alias("valid"))


def call_needs(calls: DataFrame) -> DataFrame:
    """Which calls use the result of which: number and needed.

    An identifier used several times means the latest call before the one that names it, or the first
    call of all if none is before it.
    """
    names = F.array_distinct(F.regexp_extract_all("arguments", F.lit('"@([^"]+)"'), 1))
    none = F.lit(None).cast("bigint")
    users = calls.select("conv_id", "turn", "at", F.explode(names).alias("call_id"), "arguments", "number", none.alias("needed"))
    known = calls.where("call_id IS NOT NULL").select("conv_id", "turn", "at", "call_id", "arguments", none.alias("number"), F.col("number").alias("needed"))
    log = Window.partitionBy("conv_id", "call_id").orderBy(F.asc_nulls_last("turn"), "at", F.col("needed").isNotNull(), "arguments")
    before = F.last("needed", True).over(log.rowsBetween(Window.unboundedPreceding, -1))
    first = F.first("needed", True).over(log.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    found = users.unionByName(known).select("number", F.coalesce(before, first).alias("needed"))
    return found.where("number IS NOT NULL AND needed IS NOT NULL").distinct()


def ordered_calls(calls: DataFrame) -> DataFrame:
    """Adds `place` to calls: by turn, but after all calls whose results they use; NULL within a cycle.

    Each call has its own `number`.
    """
    needs = keep(call_needs(calls), "call_needs")
    own = F.struct(F.col("turn").cast("bigint").alias("turn"), F.lit(0).alias("step"))
    rest = calls.select("number", own.alias("own"))
    waiting = needs.select("number").distinct()
    placed = keep(rest.join(waiting, "number", "left_anti").withColumnRenamed("own", "place"), "call_places")
    rest = keep(rest.join(waiting, "number", "left_semi"), "calls_waiting")
    # In each round those follow whose needs are all placed.
    while rest.head(1):
        done = placed.select(F.col("number").alias("needed"), "place")
        ready = needs.join(done, "needed", "left").groupBy("number").agg(
            F.max("place").alias("last"), F.count("*").alias("n"), F.count("place").alias("n_placed")
        )
        after = F.struct(F.col("last.turn").alias("turn"), (F.col("last.step") + 1).alias("step"))
        ready = rest.join(ready.where("n = n_placed"), "number")
        ready = keep(ready.select("number", F.greatest("own", after).alias("place")), "call_places")
        if not ready.head(1):
            break
        placed = placed.unionByName(ready)
        rest = keep(rest.join(ready, "number", "left_anti"), "calls_waiting")
    return calls.join(placed, "number", "left")


def format_conversations(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Each conversation as one line of canonical JSON: sorted keys, no spaces, no NULL fields.

    `messages` has conv_id, turn, role, text, tool_calls (an array of id, name and arguments as JSON text)
    and tool_call_id (on messages of role "tool"); `tools` has name, parameter, type and required.
    Returns conv_id, json, n_calls, n_invalid, n_unanswered and n_unlinked. Each call holds its result.
    Only fully equal rows count once. Calls without identifier and results of no call are marked
    "unlinked" and counted. Calls that wait for each other come last. Rows without conv_id are left out.
    """
    messages = messages.select("conv_id", "turn", "role", "text", "tool_calls", "tool_call_id").where("conv_id IS NOT NULL").distinct()
    linked = keep(link_results(messages).withColumn("number", F.monotonically_increasing_id()), "linked_results")
    calls = ordered_calls(keep(checked_calls(linked.where("NOT is_result"), tools), "checked_calls"))
    mark = F.when(F.col("unlinked"), True).alias("unlinked")
    call = F.struct("arguments", F.col("call_id").alias("id"), "name", "result", mark, "valid")
    late = F.struct(F.lit(2**62).alias("turn"), F.lit(0).alias("step"))
    calls = calls.select(
        "conv_id", F.coalesce("place", late).alias("place"), F.lit(1).alias("after"), F.coalesce("call_id", F.lit("")).alias("key"),
        F.to_json(F.struct(call.alias("call"))).alias("json"), F.lit(1).alias("call"),
        (~F.col("valid")).cast("int").alias("invalid"), F.col("result").isNull().cast("int").alias("unanswered"),
        F.col("unlinked").cast("int").alias("unlinked"),
    )
    place = F.struct(F.col("turn").cast("bigint").alias("turn"), F.lit(0).alias("step"))
    said = messages.where("coalesce(role, '') <> 'tool'").select(
        "conv_id", place.alias("place"), F.lit(0).alias("after"), F.lit("").alias("key"),
        F.to_json(F.struct(F.col("text").alias("content"), "role")).alias("json"),
        *[F.lit(0).alias(c) for c in ("call", "invalid", "unanswered", "unlinked")],
    )
    result = F.struct(F.col("text").alias("content"), F.col("call_id").alias("id"), mark)
    others = linked.where("is_result AND unlinked").select(
        "conv_id", place.alias("place"), F.lit(1).alias("after"), F.coalesce("call_id", F.lit("")).alias("key"),
        F.to_json(F.struct(result.alias("result"))).alias("json"),
        *[F.lit(0).alias(c) for c in ("call", "invalid", "unanswered")], F.lit(1).alias("unlinked"),
    )
    events = said.unionByName(calls).unionByName(others).groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("place", "after", "key", "json"))).alias("events"),
        *[F.sum(c).alias(n) for c, n in (("call", "n_calls"), ("invalid", "n_invalid"), ("unanswered", "n_unanswered"), ("unlinked", "n_unlinked"))],
    )
    json = F.concat(F.lit('{"messages":['), F.array_join("events.json", ","), F.lit("]}"))
    return events.select("conv_id", json.alias("json"), "n_calls", "n_invalid", "n_unanswered", "n_unlinked")
