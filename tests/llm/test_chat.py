"""Tests for linking tool calls to their results. All chat turns, tools and results are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from airshed.llm.chat import format_chats
from airshed.llm.json_schema import parse_strict_json, find_violations
from airshed.session import using_settings
from tests.comparing import get_query_plan, rows

MESSAGE_SCHEMA = """
    conv_id BIGINT, turn BIGINT, role STRING, text STRING, tool_calls STRING, tool_call_id STRING
"""
WEATHER_TOOL_SCHEMA = {
    "type": "object",
    "properties": {
        "city": {"type": "string", "minLength": 2, "pattern": "^[A-Z]"},
        "days": {"type": ["integer", "null"], "minimum": 1, "maximum": 7},
        "units": {"type": "array", "maxItems": 2, "items": {"enum": ["c", 1]}},
    },
    "required": ["city"],
    "additionalProperties": False,
}
TOOL_SCHEMAS = {"weather": WEATHER_TOOL_SCHEMA, "clock": {"type": "object"}}


def make_tool_call(call_id, *depends_on, name="clock", **extra_fields) -> dict:
    return {"id": call_id, "name": name, "depends_on": depends_on, **extra_fields}


def make_tool_call_message(turn, *calls, text=None) -> tuple:
    return turn, "assistant", text, json.dumps(calls), None


def result(turn, call_id, text="done") -> tuple:
    return turn, "tool", text, None, call_id


def make_text_message(turn, text, role="user") -> tuple:
    return turn, role, text, None, None


CHATS = {
    1: [
        make_text_message(0, 'Is it "warm"?\n'),
        make_tool_call_message(
            1,
            make_tool_call("c", "b", "a"),
            make_tool_call(
                "b",
                "a",
                name="weather",
                arguments='{ "days": 2.0, "city": "Z\\u00fcrich" }',
            ),
            make_tool_call("a", arguments={"zone": None}),
            text="Let me look.",
        ),
        result(2, "c", "third"),
        result(3, "a", "first"),
        make_text_message(4, "It is.", "assistant"),
        result(5, "b", "second"),
    ],
    2: [
        make_tool_call_message(
            0, make_tool_call("a", "b"), make_tool_call("b", "a"), make_tool_call("c")
        ),
        *(result(1, n) for n in "abc"),
    ],
    3: [
        make_tool_call_message(0, make_tool_call("a", "b", "x")),
        make_tool_call_message(1, make_tool_call("b"), make_tool_call("b")),
        result(2, "b"),
    ],
    4: [
        make_tool_call_message(0, make_tool_call("a")),
        result(1, "a"),
        result(2, "a"),
        result(3, "x"),
        result(4, None),
    ],
    5: [
        make_tool_call_message(
            0,
            make_tool_call("a", name="oracle"),
            make_tool_call("b", arguments="{} junk"),
            make_tool_call("c", name="weather"),
        ),
        *(result(1, n) for n in "abc"),
        (2, "assistant", "Oops", '[{"id": "d"', None),
    ],
    6: [
        make_text_message(None, "x" * 500_000),
        make_text_message(1, None, None),
        make_text_message(2, ""),
        make_text_message(0, "Again"),
    ]
    * 3,
    None: [make_tool_call_message(0, make_tool_call("a"), None), result(1, "a")],
}


def messages(spark, chats):
    message_rows = [
        (conv_id, *message) for conv_id, chat in chats.items() for message in chat
    ]
    extra_columns = {
        name: F.lit("extra")
        for name in ("conv", "message", "id", "place", "json", "wave")
    }
    return spark.createDataFrame(message_rows[::-1], MESSAGE_SCHEMA).withColumns(
        extra_columns
    )


@pytest.fixture(scope="module")
def records(spark) -> dict:
    return {
        row.conv_id: row
        for row in format_chats(messages(spark, CHATS), TOOL_SCHEMAS).collect()
    }


def parse_message_contents(text: str) -> list:
    return [message.get("content") for message in json.loads(text)["messages"]]


def test_orders_calls_by_dependency_and_interleaves_results(records):
    def make_call_and_result(
        call_id: str,
        name: str,
        arguments: dict,
        output: str,
        depends_on=(),
        **extra_fields,
    ) -> list[dict]:
        call = {"id": call_id, "name": name, "arguments": arguments}
        call |= {"depends_on": depends_on} if depends_on else {}
        result_message = {
            "role": "tool",
            "tool_call_id": call_id,
            "name": name,
            "content": output,
        }
        return [
            {"role": "assistant", "tool_calls": [call], **extra_fields},
            result_message,
        ]

    expected = [
        {"role": "user", "content": 'Is it "warm"?\n'},
        *make_call_and_result(
            "a", "clock", {"zone": None}, "first", content="Let me look."
        ),
        *make_call_and_result(
            "b", "weather", {"days": 2, "city": "Zürich"}, "second", ["a"]
        ),
        *make_call_and_result("c", "clock", {}, "third", ["a", "b"]),
        {"role": "assistant", "content": "It is."},
    ]
    json_options = {"sort_keys": True, "separators": (",", ":"), "ensure_ascii": False}
    assert records[1].json == json.dumps({"messages": expected}, **json_options)
    assert (records[1].n_messages, records[1].n_calls, records[1].problems) == (
        8,
        3,
        [],
    )


def test_reports_problems_without_dropping_messages(records):
    actual = {
        n: (records[n].n_messages, set(records[n].problems)) for n in (2, 3, 4, 5, None)
    }
    dependency_problems = {"later_dependency b", "unknown_dependency x"}
    argument_problems = {"malformed_arguments b", "invalid_arguments c $.city required"}
    assert actual == {
        2: (5, {"cyclic_dependency a", "cyclic_dependency b"}),
        3: (3, {"unanswered_call a", "repeated_call b", *dependency_problems}),
        4: (5, {"repeated_result a", "orphan_result x", "orphan_result"}),
        5: (5, {"unknown_tool a", "malformed_calls", *argument_problems}),
        None: (2, {"unknown_tool", "unanswered_call"}),
    }


def test_deduplicates_rows_and_sorts_null_turns_last(records):
    assert parse_message_contents(records[6].json) == ["Again", None, "", "x" * 500_000]


def test_splits_long_or_skewed_conversations_into_bounded_records(spark, scattered):
    chats = {
        1: [make_text_message(n, str(n)) for n in range(50)],
        2: [make_text_message(0, str(n)) for n in range(200)],
    }
    text_only_df = messages(spark, chats).drop("tool_calls", "tool_call_id")
    actual = rows(
        format_chats(text_only_df, {}, turns_per_record=20), "conv_id", "part", "json"
    )
    long_parts, skewed_parts = (
        [parse_message_contents(text) for conv_id, _, text in actual if conv_id == n]
        for n in (1, 2)
    )
    assert sum(long_parts, []) == [str(n) for n in range(50)] and len(long_parts) == 3
    assert (
        sorted(map(int, sum(skewed_parts, []))) == list(range(200))
        and max(map(len, skewed_parts)) < 40
    )


def test_empty_input_returns_no_records(spark):
    assert format_chats(messages(spark, {}), TOOL_SCHEMAS).isEmpty()


def test_validates_arguments_against_json_schema_keywords(spark):
    expected = {
        '{"city": "Oslo", "days": null, "units": ["c", 1.0]}': [],
        '{"city": "o", "days": 1e1}': [
            "$.city minLength",
            "$.city pattern",
            "$.days maximum",
        ],
        '{"city": 5, "days": 0.5}': ["$.city type", "$.days minimum", "$.days type"],
        '{"city": "Oslo", "days": "3", "wind": 1}': [
            "$ additionalProperties",
            "$.days type",
        ],
        '{"units": ["1", "f", "c"]}': [
            "$.city required",
            "$.units maxItems",
            "$.units[] enum",
        ],
        "[]": ["$ type"],
    }
    input_df = spark.createDataFrame([(text,) for text in expected], "text STRING")
    parsed_df = input_df.withColumn("value", parse_strict_json(F.col("text")))
    violations_df = parsed_df.select(
        "text", F.array_sort(find_violations(F.col("value"), WEATHER_TOOL_SCHEMA))
    )
    assert dict(rows(violations_df)) == expected
    with pytest.raises(ValueError, match="oneOf"):
        find_violations(F.col("value"), {"oneOf": []})


def test_salts_skewed_call_id_without_losing_results(spark):
    # Synthetic hot key: one tool call with thousands of results.
    messages = spark.range(6_000).selectExpr(
        "1 AS conv_id",
        "id AS turn",
        "if(id = 0, 'assistant', 'tool') AS role",
        "string(id) AS text",
        """if(id = 0, '[{"id":"a","name":"clock"}]', NULL) AS tool_calls""",
        "if(id > 0, 'a', NULL) AS tool_call_id",
    )
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        formatted = format_chats(messages, {"clock": {}})
        assert "_salt" in get_query_plan(formatted)
        actual = formatted.collect()
    assert sum(row.n_messages for row in actual) == 6_000
    assert [problem for row in actual for problem in row.problems] == [
        "repeated_result a"
    ] * 5_998
