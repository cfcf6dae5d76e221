"""Tests for tool-call chat formatting. All chat turns, calls and results are synthetic test data."""

import json

import pytest
from pyspark.sql.functions import col, lit, parse_json

from claimhouse.llm.json_schema import find_violations
from claimhouse.llm.tool_calls import MESSAGES_SCHEMA, format_tool_chats
from tests.llm.support import run_with_empty_input_check
from tests.support import make_df, get_executed_plan

SCHEMA = {
    "type": "object",
    "required": ["q"],
    "additionalProperties": False,
    "properties": {
        "q": {"type": "string", "minLength": 1, "pattern": "^[a-z]*$"},
        "n": {"type": ["integer", "null"], "minimum": 1, "exclusiveMaximum": 10},
        "tags": {"type": "array", "maxItems": 2, "items": {"enum": ["a", 1, True]}},
        "near": {"type": "object", "required": ["x"], "description": "A point."},
    },
}
TOOLS = {"find": SCHEMA, "any": {}}


def make_tool_call(call_id, *dependencies, tool="any", arguments="{}"):
    return {
        "id": call_id,
        "name": tool,
        "arguments": arguments,
        "depends_on": list(dependencies),
    }


def make_tool_call_turn(conv_id, turn, *calls, text=None):
    return conv_id, turn, "assistant", text, None, list(calls)


def result(conv_id, turn, call_id, text="done"):
    return conv_id, turn, "tool", text, call_id, None


def make_text_turn(conv_id, turn, text, role="user"):
    return conv_id, turn, role, text, None, None


LOG = [
    make_text_turn(1, 0, 'Say "é"\n'),
    make_tool_call_turn(
        1,
        1,
        make_tool_call(
            "a", tool="find", arguments='{ "q":"x", "near": {"y": 1.50, "x": null} }'
        ),
        text="Wait.",
    ),
    result(1, 2, "a"),
    result(2, 0, "c"),
    make_tool_call_turn(
        2,
        1,
        make_tool_call("a", "b", "c"),
        make_tool_call("b", "c"),
        make_tool_call("c", "late"),
        make_tool_call("free"),
    ),
    *(result(2, 2, call_id) for call_id in ("b", "a", "late", "free", "last")),
    make_text_turn(2, 3, "between"),
    make_tool_call_turn(2, 4, make_tool_call("late", "free")),
    make_tool_call_turn(2, 5, make_tool_call("last", "a")),
    make_tool_call_turn(
        3,
        0,
        make_tool_call("x", "y"),
        make_tool_call("y", "x"),
        make_tool_call("after", "x"),
        make_tool_call("self", "self"),
        make_tool_call("lost", "gone", None),
    ),
    make_tool_call_turn(
        4,
        0,
        make_tool_call("a", tool="gone"),
        make_tool_call(None),
        make_tool_call("b", arguments='{"q": '),
        make_tool_call("c", tool="find"),
        None,
    ),
    make_tool_call_turn(4, 1, make_tool_call("a")),
    *(
        result(4, 2, "a", "first"),
        result(4, 3, "a", "second"),
        result(4, 4, "free"),
        result(4, 5, None),
    ),
    *[make_text_turn(None, None, None, None), make_text_turn(None, 1, "x" * 500_000)]
    * 2,
    *[make_tool_call_turn(None, 2, make_tool_call("a")), result(None, 11, "a")] * 2,
    *(make_text_turn(None, 12, text) for text in ("", "tie")),
]


@pytest.fixture(scope="module")
def chats(spark):
    def transform(messages):
        formatted_df = format_tool_chats(
            messages.withColumn("place", lit("clash")), TOOLS, turns_per_part=10
        )
        assert "Python" not in get_executed_plan(formatted_df)
        return formatted_df

    return {
        (row.conv_id, row.part): row
        for row in run_with_empty_input_check(spark, MESSAGES_SCHEMA, LOG, transform)
    }


def get_transcript_entries(chats, conv_id, entry_type=None, part=0):
    return [
        entry
        for entry in json.loads(chats[conv_id, part].transcript)
        if entry_type in (None, entry["type"])
    ]


def test_transcript_is_canonical_json(chats):
    assert chats[1, 0][2:] == (
        '[{"content":"Say \\"é\\"\\n","role":"user","type":"message"},'
        '{"content":"Wait.","role":"assistant","type":"message"},'
        '{"arguments":{"near":{"x":null,"y":1.5},"q":"x"},"depends_on":[],"id":"a","name":"find","problems":[],'
        '"type":"tool_call"},{"content":"done","id":"a","problems":[],"type":"tool_result"}]',
        *(4, 1, [], True),
    )
    for row in chats.values():
        parsed = json.loads(row.transcript)
        assert row.transcript == json.dumps(
            parsed, sort_keys=True, separators=(",", ":"), ensure_ascii=False
        )


def test_calls_are_topologically_sorted_and_followed_by_their_results(chats):
    order = [
        entry.get("id", "said") + "!" * (entry["type"] == "tool_result")
        for entry in get_transcript_entries(chats, 2)
    ]
    assert (
        order == "free free! said late late! c c! b b! a a! last last!".split()
        and chats[2, 0].is_valid
    )


def test_reports_cycles_and_unknown_dependencies(chats):
    problems = {
        entry["id"]: set(entry["problems"]) - {"no_result"}
        for entry in get_transcript_entries(chats, 3)
    }
    assert problems == {
        "x": {"cycle"},
        "y": {"cycle"},
        "self": {"cycle"},
        "after": set(),
        "lost": {"unknown_dependency"},
    }


def test_invalid_calls_and_results_are_retained_and_flagged(chats):
    assert [
        (entry["id"], entry["arguments"], entry["problems"])
        for entry in get_transcript_entries(chats, 4, "tool_call")
    ] == [
        ("a", {}, ["unknown_tool"]),
        (None, {}, ["no_id"]),
        ("b", '{"q": ', ["malformed_arguments", "no_result"]),
        ("c", {}, ["$.q: required", "no_result"]),
        (None, None, ["malformed_arguments", "no_id"]),
        ("a", {}, ["repeated_id"]),
    ]
    problems = [
        (entry["content"], entry["problems"])
        for entry in get_transcript_entries(chats, 4, "tool_result")
    ]
    assert problems == [
        ("first", []),
        ("second", ["repeated_result"]),
        ("done", ["no_call"]),
        ("done", ["no_call"]),
    ]


def test_handles_nulls_duplicates_ties_and_multipart_conversations(chats):
    parts = sorted(part for conv_id, part in chats if conv_id is None)
    first_part, tied_part, null_turn_part = (
        get_transcript_entries(chats, None, part=part) for part in parts
    )
    assert [entry["type"] for entry in first_part] == [
        "message",
        "tool_call",
        "tool_result",
    ]
    assert len(first_part[0]["content"]) == 500_000 and sorted(
        entry["content"] for entry in tied_part
    ) == ["", "tie"]
    assert null_turn_part == [{"content": None, "role": None, "type": "message"}]


def test_arguments_are_validated_recursively(spark):
    cases = {
        '{"q": "ok", "n": 9.0, "tags": ["a", true], "near": {"x": 0}}': [],
        '{"q": "ok", "n": null}': [],
        '["q"]': ["$: type"],
        '{"q": null, "n": "5"}': ["$.q: type", "$.n: type"],
        '{"q": "", "n": 0.5}': ["$.q: minLength", "$.n: type", "$.n: minimum"],
        '{"q": "A", "n": 10, "other": 1}': [
            "$: additionalProperties",
            "$.q: pattern",
            "$.n: exclusiveMaximum",
        ],
        '{"tags": [1, "1", "b"], "q": "ok"}': ["$.tags: maxItems", "$.tags[]: enum"],
        '{"near": {}}': ["$.q: required", "$.near.x: required"],
    }
    violations_df = make_df(spark, "json string", *zip(cases)).select(
        "json", find_violations(parse_json("json"), SCHEMA)
    )
    assert dict(violations_df.collect()) == cases
    with pytest.raises(ValueError, match="oneOf"):
        find_violations(col("value"), {"oneOf": []})
