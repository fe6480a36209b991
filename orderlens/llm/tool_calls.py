"""Chat transcripts with tool calls as canonical JSON.

Calls and results are linked by a join on their identifier.  Messages that answer
no call keep the order of their turns.  Each is followed by the answers to its
calls, then by the answers to calls that those made, and so on, wherever they
landed; so every answer comes after its call.  Arguments are checked against the
tools' parameters.  JSON is canonical: keys in order, no white space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART_TURNS = 128


def _kind(value: Column) -> Column:
    """JSON Schema's name for the type of a variant value; a number without a fraction is an integer, as 1.0 is."""
    name = F.schema_of_variant(value)
    whole = F.when(name.startswith("DECIMAL"), F.try_variant_get(value, "$", "string").rlike(r"^-?\d+(\.0*)?$")).otherwise(
        F.try_variant_get(value, "$", "double") % 1 == 0
    )
    numeric = name.startswith("DECIMAL") | name.isin("BIGINT", "DOUBLE", "FLOAT")
    return (
        F.when((name == "BIGINT") | (numeric & whole), "integer")
        .when(numeric, "number")
        .when(name == "STRING", "string")
        .when(name == "BOOLEAN", "boolean")
        .when(name.startswith("ARRAY"), "array")
        .when(name.startswith("OBJECT"), "object")
        .otherwise("null")
    )


def _problems(calls: DataFrame, tools: DataFrame) -> DataFrame:
    """The calls with canonical ``arguments`` and what is wrong with them."""
    parameter = F.struct(F.col("type"), F.coalesce("required", F.lit(False)).alias("required"))
    known = (
        tools.where("tool is not null and parameter is not null")
        .groupBy("tool", "parameter")
        .agg(F.max(parameter).alias("expected"))
        .groupBy("tool")
        .agg(F.map_from_entries(F.collect_list(F.struct("parameter", "expected"))).alias("parameters"))
    )
    parsed = F.try_parse_json("arguments")
    given = F.when(F.schema_of_variant(parsed).startswith("OBJECT"), F.from_json("arguments", "map<string,variant>"))
    calls = calls.withColumns({"parsed": parsed, "given": given}).join(known, calls["name"] == known["tool"], "left")

    def wrong(key: Column, value: Column) -> Column:
        expected, found = F.col("parameters")[key]["type"], _kind(value)
        fits = (expected == found) | ((expected == "number") & (found == "integer")) | expected.isNull()
        return F.when(~F.map_contains_key("parameters", key), F.concat(F.lit("unknown argument "), key)).when(~fits, F.concat(F.lit("wrong type of "), key))

    entries = F.map_entries("given")
    each = F.transform(entries, lambda e: wrong(e["key"], e["value"]))
    needed = F.filter(F.map_entries("parameters"), lambda e: e["value"]["required"] & ~F.map_contains_key("given", e["key"]))
    missing = F.transform(needed, lambda e: F.concat(F.lit("missing argument "), e["key"]))
    problems = (
        F.when(F.col("parameters").isNull(), F.array(F.lit("unknown tool")))
        .when(F.col("given").isNull(), F.array(F.lit("arguments are no JSON object")))
        .otherwise(F.array_sort(F.array_compact(F.concat(each, missing))))
    )
    return calls.select("conv_id", "key", "place", "call_id", "name", F.coalesce(F.to_json("parsed"), "arguments").alias("arguments"), problems.alias("problems"))


def _chain_ends(answers: DataFrame) -> DataFrame:
    """Where chains of answers that make calls themselves begin.

    ``answers`` has ``conv_id``, ``key`` and ``caller`` (key of the message that
    made the call), and ``turn``.  Returns ``conv_id``, ``key``, ``root`` (the first
    message of the chain), ``depth`` (links from there) and ``cut``: calls that
    answer each other in a circle begin at the earliest message, whose own link
    is ignored.

    Every step doubles the links that are followed, so the number of joins grows
    with the logarithm of the longest chain.
    """
    order = F.struct(F.col("turn").isNull().alias("late"), "turn", "key")
    links = answers.select("conv_id", "key", "caller", order.alias("order")).checkpoint()
    most = links.count()

    def followed(links: DataFrame) -> DataFrame:
        """Each message with the ``root`` reached, the ``depth`` of it, whether it is ``open`` (more links follow) and the ``least`` on the way."""
        inner = links.select("conv_id", F.col("key").alias("caller"), F.lit(True).alias("open"))
        state = links.join(inner, ["conv_id", "caller"], "left").select(
            "conv_id", "key", "order", F.col("caller").alias("root"), F.lit(1).cast("long").alias("depth"), F.coalesce("open", F.lit(False)).alias("open"), F.col("order").alias("least")
        )
        reach = 1
        while reach <= 2 * most and not state.where("open").isEmpty():
            further = state.select(
                "conv_id", F.col("key").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"), F.col("open").alias("still"), F.col("least").alias("other")
            )
            met = state.join(further, ["conv_id", "root"], "left")
            state = met.select(
                "conv_id",
                "key",
                "order",
                F.coalesce("next", "root").alias("root"),
                (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
                F.coalesce("still", F.lit(False)).alias("open"),
                F.least("least", F.coalesce("other", "least")).alias("least"),
            ).checkpoint()
            reach *= 2
        return state

    state = followed(links)
    circling = state.where("open")
    on_circle = circling.select("conv_id", F.col("root").alias("key")).distinct()
    cut = circling.where("order = least").join(on_circle, ["conv_id", "key"], "left_semi").select("conv_id", "key").checkpoint()
    if not cut.isEmpty():
        state = followed(links.join(cut, ["conv_id", "key"], "left_anti"))
    ends = state.select("conv_id", "key", "root", "depth", F.lit(False).alias("cut"))
    return ends.unionByName(cut.select("conv_id", "key", F.col("key").alias("root"), F.lit(0).cast("long").alias("depth"), F.lit(True).alias("cut")))


def _placed(messages: DataFrame, linked: DataFrame) -> DataFrame:
    """Linked messages with ``anchor`` (turn of the message that they follow, or their own) and ``depth`` (links from it)."""
    own = linked.withColumns({"anchor": F.when(F.col("made").isNull(), F.col("turn")).otherwise(F.col("made.turn")), "depth": F.col("made").isNotNull().cast("long")})
    if messages.where("tool_call_id is not null and size(tool_calls) > 0").isEmpty():
        return own
    chained = linked.where("made is not null and size(tool_calls) > 0").select("conv_id", "key", F.col("made.key").alias("caller"), "turn")
    turns = messages.select("conv_id", F.col("key").alias("root"), F.col("turn").alias("root_turn"))
    ends = _chain_ends(chained).join(turns, ["conv_id", "root"], "left")
    callers = ends.select("conv_id", F.col("key").alias("caller"), F.col("root_turn").alias("far_turn"), F.col("depth").alias("far"))
    cut = ends.where("cut").select("conv_id", "key", "cut")
    found = own.withColumn("caller", F.col("made.key")).join(callers, ["conv_id", "caller"], "left").join(cut, ["conv_id", "key"], "left")
    first, far = F.col("cut").isNotNull(), F.col("far").isNotNull()
    return found.withColumns(
        {
            "anchor": F.when(first, F.col("turn")).when(far, F.col("far_turn")).otherwise(F.col("anchor")),
            "depth": F.when(first, 0).when(far, F.col("far") + 1).otherwise(F.col("depth")),
        }
    )


def format_chats(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Transcripts as canonical JSON.

    ``messages`` has ``conv_id``, ``turn``, ``role``, ``text``, ``tool_calls``
    (array of structs of ``id``, ``name`` and ``arguments``) and
    ``tool_call_id`` (of the call that a message answers).  ``tools`` has one
    row per parameter: ``tool``, ``parameter``, ``type`` (a JSON Schema type)
    and ``required``.  Equal rows count once.

    Returns one row per ``conv_id`` and ``part`` (of 128 turns, so that no row
    grows without bound): ``messages`` (a JSON array), ``n_messages``,
    ``n_calls``, ``n_answered``, ``n_invalid`` and ``n_orphans`` (results
    without a call, which stay at their own turn).  Of calls with the same id
    the first has the results, the others none; calls without an id have none
    either.  Of messages that answer each other's calls in a circle, the earliest
    stays at its own turn.  Messages without a turn come last, in a part of their
    own (null), and rows without a ``conv_id`` are left out.
    """
    columns = ["conv_id", "turn", "role", "text", "tool_calls", "tool_call_id"]
    messages = messages.select(columns).where("conv_id is not null").distinct()
    messages = messages.withColumn("key", F.xxhash64(F.to_json(F.struct(*columns[1:]))))
    calls = messages.select("conv_id", "turn", "key", F.posexplode("tool_calls").alias("place", "call")).where("call is not null")
    calls = calls.select("conv_id", "turn", "key", "place", F.col("call.id").alias("call_id"), "call.name", "call.arguments")
    first = (
        calls.where("call_id is not null")
        .groupBy("conv_id", F.col("call_id").alias("tool_call_id"))
        .agg(F.min(F.struct(F.col("turn").isNull().alias("late"), "turn", "key", "place")).alias("made"))
    )
    linked = messages.join(first, ["conv_id", "tool_call_id"], "left")
    answered = linked.where("made is not null").select("conv_id", "made.key", "made.place", F.lit(True).alias("answered")).distinct()
    checked = _problems(calls, tools).join(answered, ["conv_id", "key", "place"], "left")
    made = checked.groupBy("conv_id", "key").agg(
        F.array_sort(F.collect_list(F.struct("place", "arguments", F.col("call_id").alias("id"), "name"))).alias("calls"),
        F.count("*").alias("n_calls"),
        F.count("answered").alias("n_answered"),
        F.count(F.when(F.size("problems") > 0, 1)).alias("n_invalid"),
    )
    rows = _placed(messages, linked).join(made, ["conv_id", "key"], "left")
    line = F.to_json(
        F.struct(
            F.col("text").alias("content"),
            "role",
            "tool_call_id",
            F.transform("calls", lambda c: F.struct(c["arguments"].alias("arguments"), c["id"].alias("id"), c["name"].alias("name"))).alias("tool_calls"),
        )
    )
    place = F.when(F.col("depth") > 0, F.col("made.place") + 1).otherwise(0)
    placed = rows.select(
        "conv_id",
        F.floor(F.col("anchor") / PART_TURNS).alias("part"),
        F.struct(F.col("anchor").alias("turn"), "depth", place.alias("after"), F.col("turn").alias("own"), line.alias("line")).alias("message"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_calls", "n_answered", "n_invalid")],
        (F.col("tool_call_id").isNotNull() & F.col("made").isNull()).cast("long").alias("n_orphans"),
    )
    sums = [F.sum(c).alias(c) for c in ("n_calls", "n_answered", "n_invalid", "n_orphans")]
    grouped = placed.groupBy("conv_id", "part").agg(F.array_sort(F.collect_list("message")).alias("all"), *sums)
    joined = F.concat(F.lit("["), F.array_join(F.transform("all", lambda m: m["line"]), ","), F.lit("]"))
    return grouped.select("conv_id", "part", joined.alias("messages"), F.size("all").alias("n_messages"), "n_calls", "n_answered", "n_invalid", "n_orphans")
