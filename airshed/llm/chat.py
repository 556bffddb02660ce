"""Turning logged chat messages with tool calls into canonical JSON records.

Logs hold results in the order in which tools happened to finish, and calls in any order. Here a
hash join on the call's id links each result to its call. The calls of a message are sorted
topologically into waves, each of which needs only earlier ones, and every wave is followed by its
results. Arguments are checked against their tool's schema.

Everything runs in built-in functions. Calls and results are reduced to one row per id before they
are joined, an id that many messages mention is salted, and a record covers a bounded number of
messages, so no conversation is ever too long.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.columns import once
from airshed.llm.documents import MAX_LONG, let, materialize_with_cleanup
from airshed.llm.json_schema import parse_strict_json, find_violations
from airshed.operators.joins import join_dimension

TURNS_PER_RECORD = 4096

_TOOL_CALLS_SCHEMA = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"


def format_chats(
    messages: DataFrame,
    tools: Mapping[str, Mapping],
    turns_per_record: int = TURNS_PER_RECORD,
) -> DataFrame:
    """Return ``conv_id``, ``part``, ``n_messages``, ``n_calls``, ``problems`` and ``json``.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``. It may have ``tool_calls``, a
    JSON array of objects with ``id``, ``name``, ``arguments`` and ``depends_on`` (ids of calls
    whose results are needed), and ``tool_call_id``, which a message of role ``tool`` answers.
    ``tools`` maps each tool's name to the JSON Schema of its arguments.

    A conversation is one record for each ``part`` of ``turns_per_record`` turn numbers. If repeated
    turn numbers put more messages than that in a part, it is split by turn and by ``piece``. The
    ``json`` has sorted keys, no spaces and no null members outside arguments.

    Nothing is dropped for a fault. ``problems`` lists, with the call's id: ``malformed_calls``,
    ``unknown_tool``, ``malformed_arguments``, ``invalid_arguments``, ``cyclic_dependency``,
    ``unknown_dependency``, ``later_dependency``, ``repeated_call``, ``unanswered_call``,
    ``repeated_result`` and ``orphan_result``. The first call and result of an id are linked; other
    results stay at their turns.

    Repeated rows count once. Null turns come last in part 0, and a hash orders equal turns.
    Null conversation ids form one conversation, and a null call id links nothing. An empty table
    gives no rows, and extra columns are ignored.
    """
    parsed = _parse_messages(messages)
    is_result = F.col("role").eqNullSafe("tool")
    waves = _assign_call_levels(parsed.filter(~is_result))
    results = parsed.filter(is_result).select(
        "conv",
        F.lit("result").alias("kind"),
        F.col("answers").alias("id"),
        _build_sort_key(0, 0),
        "text",
    )
    mentions = _extract_call_references(waves).unionByName(
        results, allowMissingColumns=True
    )
    entries = _build_message_entries(waves, tools).unionByName(
        _link_tool_results(materialize_with_cleanup(mentions))
    )
    return _build_records(entries, parsed, turns_per_record)


def _parse_messages(messages: DataFrame) -> DataFrame:
    def optional(name: str) -> Column:
        return (F.col(name) if name in messages.columns else F.lit(None)).cast("string")

    fields = {
        "role": F.col("role"),
        "text": F.col("text"),
        "call_text": optional("tool_calls"),
        "answers": optional("tool_call_id"),
    }
    return messages.select(
        # Unlike a bare column, a struct joins null to null.
        F.struct("conv_id").alias("conv"),
        F.coalesce(F.col("turn").cast("long"), F.lit(MAX_LONG)).alias("turn"),
        F.xxhash64(*map(F.xxhash64, fields.values())).alias("message"),
        *(value.alias(name) for name, value in fields.items()),
    )


def _build_sort_key(wave: Column | int, slot: Column | int) -> Column:
    """Where something stands: a wave's message has slot -1, its calls and results the others."""
    within = F.lit(wave).alias("wave"), F.lit(slot).alias("slot")
    return F.struct("turn", "message", *within).alias("place")


def _assign_call_levels(spoken: DataFrame) -> DataFrame:
    """One row per wave of ``calls``, or one without calls, by Kahn's algorithm.

    Calls that wait for each other form a last wave, which is ``cyclic``.
    """

    def state(waves: Column, waiting: Column) -> Column:
        return F.struct(waves.alias("waves"), waiting.alias("waiting"))

    def wave(calls: Column, cyclic: bool) -> Column:
        return F.array(F.struct(calls.alias("calls"), F.lit(cyclic).alias("cyclic")))

    def release(current: Column, _: Column) -> Column:
        waiting = current["waiting"]

        def blocked(call: Column) -> Column:
            return F.coalesce(
                F.arrays_overlap(call["depends_on"], waiting["id"]), F.lit(False)
            )

        ready = F.filter(waiting, lambda call: ~blocked(call))
        return state(
            F.concat(current["waves"], wave(ready, False)), F.filter(waiting, blocked)
        )

    def finish(last: Column) -> Column:
        waves = F.concat(last["waves"], wave(last["waiting"], True))
        return F.filter(waves, lambda each: F.size(each["calls"]) > 0)

    listed = F.col("listed")
    nothing = F.array().cast(_TOOL_CALLS_SCHEMA)
    waves = F.aggregate(listed, state(wave(nothing, False), listed), release, finish)
    is_list = F.to_json(parse_strict_json(F.col("call_text"))).startswith("[")
    return (
        spoken.select(
            "*",
            once(F.when(is_list, F.from_json("call_text", _TOOL_CALLS_SCHEMA))).alias(
                "listed"
            ),
        )
        .select("*", F.posexplode_outer(waves).alias("wave", "found"))
        .withColumns(
            {
                "wave": F.coalesce("wave", F.lit(0)),
                "calls": F.coalesce("found.calls", nothing),
                "cyclic": F.col("found.cyclic"),
                "unreadable": F.when(listed.isNull(), F.col("call_text")),
            }
        )
    )


def _build_message_entries(waves: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """The entries of all messages but results. A message's text goes with its first wave."""

    def written_out(call: Column, arguments: Column) -> Column:
        return _build_sorted_struct(
            arguments=F.coalesce(arguments, call["arguments"].try_cast("variant")),
            depends_on=_null_if_empty(
                F.array_sort(F.array_distinct(call["depends_on"]))
            ),
            id=call["id"],
            name=call["name"],
        )

    def faults(call: Column, arguments: Column) -> Column:
        found = F.when(
            arguments.isNull(),
            F.array(_format_problem("malformed_arguments", call["id"])),
        )
        for name, schema in tools.items():
            rules = find_violations(arguments, schema)
            named = F.transform(
                rules,
                lambda rule: _format_problem("invalid_arguments", call["id"], rule),
            )
            found = found.when(call["name"] == name, named)
        found = found.otherwise(F.array(_format_problem("unknown_tool", call["id"])))
        cycle = F.when(
            F.col("cyclic"), _format_problem("cyclic_dependency", call["id"])
        )
        return F.concat(found, F.array(cycle))

    def read_arguments(call: Column) -> Column:
        return parse_strict_json(F.coalesce(call["arguments"], F.lit("{}")))

    message = _build_sorted_struct(
        content=F.when(F.col("wave") == 0, F.col("text")),
        malformed_calls=F.col("unreadable"),
        role=F.col("role"),
        tool_calls=_null_if_empty(F.zip_with("calls", "arguments", written_out)),
    )
    malformed = F.when(F.col("unreadable").isNotNull(), "malformed_calls")
    problems = F.concat(
        F.flatten(F.zip_with("calls", "arguments", faults)), F.array(malformed)
    )
    return waves.withColumn("arguments", F.transform("calls", read_arguments)).select(
        "conv",
        _build_sort_key(F.col("wave"), -1),
        _to_json(message).alias("json"),
        F.size("calls").alias("n_calls"),
        F.array_compact(problems).alias("problems"),
    )


def _extract_call_references(waves: DataFrame) -> DataFrame:
    """A row for the id of each call, and for each id that it needs."""

    def mention(kind: str, call_id: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), call_id.alias("id"))

    needs = F.transform(
        F.coalesce("call.depends_on", F.array()), lambda each: mention("need", each)
    )
    ids = F.inline(F.concat(F.array(mention("call", F.col("call.id"))), needs))
    calls = waves.filter(F.col("call_text").isNotNull()).select(
        "conv", "turn", "message", "wave", F.posexplode("calls").alias("slot", "call")
    )
    return calls.select(
        "conv", ids, _build_sort_key(F.col("wave"), F.col("slot")), "call.name"
    )


def _link_tool_results(mentions: DataFrame) -> DataFrame:
    """The entries of results, moved to their calls, and of the faults in saved ``mentions``."""
    kind = F.col("kind")
    place = F.col("place")
    key = ["conv", "id"]

    def first(wanted: str, value: Column) -> DataFrame:
        known = mentions.filter((kind == wanted) & F.col("id").isNotNull())
        return known.groupBy(*key).agg(F.min(value).alias(wanted))

    calls = first("call", F.struct(place, "name"))
    results = first("result", place)
    links = materialize_with_cleanup(
        calls.join(results.hint("shuffle_hash"), key, "left")
    )

    called = F.col("call.place")
    answered = F.col("result")
    is_later = F.struct(called["turn"], called["message"]) > F.struct(
        place["turn"], place["message"]
    )
    fault = (
        F.when((kind == "need") & called.isNull(), "unknown_dependency")
        .when((kind == "need") & is_later, "later_dependency")
        .when((kind == "call") & (place != called), "repeated_call")
        .when((kind == "call") & answered.isNull(), "unanswered_call")
        .when((kind == "result") & called.isNull(), "orphan_result")
        .when((kind == "result") & (place != answered), "repeated_result")
    )
    message = _build_sorted_struct(
        content=F.col("text"),
        name=F.col("call.name"),
        role=F.lit("tool"),
        tool_call_id=F.col("id"),
    )
    problem = F.when(fault.isNotNull(), _format_problem(fault, F.col("id")))
    # The mentions of an id may all be equal, so only their place in the file can spread them.
    numbered = mentions.withColumn("row", F.col("_metadata.row_index"))
    return (
        join_dimension(numbered, links, key, ["row"])
        .filter((kind == "result") | fault.isNotNull())
        .select(
            "conv",
            F.when(fault.isNull(), called).otherwise(place).alias("place"),
            F.when(kind == "result", _to_json(message)).alias("json"),
            F.lit(0).alias("n_calls"),
            F.array_compact(F.array(problem)).alias("problems"),
        )
    )


def _build_records(entries: DataFrame, parsed: DataFrame, limit: int) -> DataFrame:
    def part_of(turn: str) -> Column:
        known = F.when(F.col(turn) < MAX_LONG, F.col(turn)).otherwise(0)
        return F.call_function("div", known, F.lit(limit)).alias("part")

    distinct = parsed.select("conv", "turn", "message").distinct()
    sizes = (
        distinct.groupBy("conv", part_of("turn")).count().filter(F.col("count") > limit)
    )
    crowded = materialize_with_cleanup(
        sizes.select("conv", "part", F.ceil(F.col("count") / limit).alias("pieces"))
    )
    placed = join_dimension(
        entries.select("*", part_of("place.turn")), crowded, ["conv", "part"], ["place"]
    )
    share = F.pmod("place.message", "pieces")
    piece = F.when(share.isNotNull(), F.struct("place.turn", share.alias("share")))

    ordered = F.array_sort(
        F.collect_set(F.struct("place", "json", "n_calls", "problems"))
    )
    texts = F.array_compact("entries.json")
    return (
        placed.groupBy("conv", "part", piece.alias("piece"))
        .agg(ordered.alias("entries"))
        .select(
            "conv.conv_id",
            "part",
            "piece",
            F.size(texts).alias("n_messages"),
            F.aggregate("entries.n_calls", F.lit(0), lambda total, n: total + n).alias(
                "n_calls"
            ),
            F.flatten("entries.problems").alias("problems"),
            F.concat(
                F.lit('{"messages":['), F.array_join(texts, ","), F.lit("]}")
            ).alias("json"),
        )
    )


def _format_problem(fault: Column | str, *details: Column) -> Column:
    return F.concat_ws(" ", F.lit(fault), *details)


def _null_if_empty(values: Column) -> Column:
    return let(values, lambda held: F.when(F.size(held) > 0, held))


def _build_sorted_struct(**members: Column) -> Column:
    return F.struct(*(members[name].alias(name) for name in sorted(members)))


def _to_json(value: Column) -> Column:
    return F.to_json(value, {"ignoreNullFields": "true"})
