"""Tests for tool-call linking against hand-computed results. All chat turns are synthetic."""

import json
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from packyard.llm import tool_calls
from packyard.llm.json_values import (
    canonical_json,
    check_schema,
    parse_json,
    iter_violations,
)
from packyard.llm.tool_calls import (
    TOOL_CALLS_TYPE,
    compute_dependency_levels,
    format_conversations,
)
from tests.support import get_query_plan, values

TOOLS = {
    "find": {
        "type": "object",
        "properties": {"city": {"type": "string"}},
        "required": ["city"],
    },
    "ping": True,
}


def make_message_turn(turn, text, role="user"):
    return turn, role, text, None, None


def make_tool_call_turn(turn, *calls, text=None):
    return turn, "assistant", text, list(calls), None


def make_tool_result_turn(turn, call_id, text="ok"):
    return turn, "tool", text, None, call_id


def make_ping_call(call_id, depends_on=None):
    return (
        call_id,
        "ping",
        depends_on and json.dumps({"after": [{"$result": depends_on}]}),
    )


CONVERSATIONS = {
    1: [
        make_tool_result_turn(0, "b", "Tartu"),
        make_message_turn(1, 'Where is "é"?\x1f'),
        make_tool_call_turn(
            2,
            ("a", "find", '{"z": 1.0, "city": {"$result": "b"}}'),
            make_ping_call("b"),
            make_ping_call("c"),
            text="Hm",
        ),
        make_tool_result_turn(3, "a", "south"),
        make_message_turn(4, "There.", "assistant"),
        make_tool_result_turn(5, "c"),
    ],
    2: [
        make_tool_call_turn(1, make_ping_call("a")),
        make_tool_result_turn(2, "a"),
        make_tool_call_turn(3, make_ping_call("b", "a")),
        make_tool_result_turn(4, "b"),
    ],
    10: [make_tool_call_turn(1, ("a", "nope", "{}")), make_tool_result_turn(2, "a")],
    11: [
        make_tool_call_turn(1, ("a", "find", '{"city": ')),
        make_tool_result_turn(2, "a"),
    ],
    12: [
        make_tool_call_turn(1, ("a", "find", '{"city": 5}')),
        make_tool_result_turn(2, "a"),
    ],
    13: [make_tool_call_turn(1, make_ping_call(None)), make_tool_result_turn(2, None)],
    14: [
        make_tool_call_turn(1, make_ping_call("a")),
        make_tool_call_turn(1, make_ping_call("a")),
        make_tool_result_turn(2, "a"),
        make_tool_result_turn(2, "a"),
    ],
    15: [
        make_tool_call_turn(1, make_ping_call("a", "b")),
        make_tool_result_turn(2, "a"),
        make_tool_call_turn(3, make_ping_call("b")),
        make_tool_result_turn(4, "b"),
    ],
    16: [
        make_tool_call_turn(1, make_ping_call("a", "b"), make_ping_call("b", "a")),
        make_tool_result_turn(2, "a"),
        make_tool_result_turn(3, "b"),
    ],
    20: [
        make_message_turn(1, "x" * 2_000_000),
        make_message_turn(None, None, None),
        make_tool_call_turn(2, None),
    ],
    21: [
        make_message_turn(1, "same"),
        make_message_turn(1, "same"),
        make_message_turn(1, "tie"),
        make_message_turn(1, "first", "system"),
    ],
    None: [make_tool_call_turn(1, make_ping_call("a")), make_tool_result_turn(2, "a")],
}


def make_conversation_log_df(spark, conversations):
    rows = [
        (conv_id, *row) for conv_id, turns in conversations.items() for row in turns
    ]
    schema = f"""conv_id long, turn long, role string, text string, tool_calls {TOOL_CALLS_TYPE},
        tool_call_id string"""
    extra_columns = {
        name: lit(0)
        for name in ("place", "message", "call_id", "part", "problems", "json")
    }
    return spark.createDataFrame(rows, schema).coalesce(2).withColumns(extra_columns)


@pytest.fixture(scope="module")
def formatted(spark):
    rows = format_conversations(
        make_conversation_log_df(spark, CONVERSATIONS), TOOLS
    ).collect()
    assert len(rows) == len(CONVERSATIONS)
    return {row.conv_id: row for row in rows}


def test_calls_are_grouped_by_dependency_level_and_followed_by_results(formatted):
    assert formatted[1].json == (
        '{"messages":[{"content":"Where is \\"é\\"?\\u001f","role":"user"},'
        '{"content":"Hm","role":"assistant","tool_calls":['
        '{"arguments":{},"id":"b","name":"ping"},{"arguments":{},"id":"c","name":"ping"}]},'
        '{"content":"Tartu","name":"ping","role":"tool","tool_call_id":"b"},'
        '{"content":"ok","name":"ping","role":"tool","tool_call_id":"c"},'
        '{"content":null,"role":"assistant","tool_calls":['
        '{"arguments":{"city":{"$result":"b"},"z":1},"id":"a","name":"find"}]},'
        '{"content":"south","name":"find","role":"tool","tool_call_id":"a"},'
        '{"content":"There.","role":"assistant"}]}'
    )
    assert (formatted[1].n_messages, formatted[1].n_calls) == (7, 3)


def test_reports_exact_validation_errors(formatted):
    assert {
        conv_id: row.problems for conv_id, row in formatted.items() if not row.valid
    } == {
        10: ["unknown_tool"],
        11: ["malformed_arguments"],
        12: ["invalid_arguments $.city: type"],
        13: ["missing_call_id", "orphan_result", "unanswered_call"],
        14: ["duplicate_call_id", "duplicate_result"],
        15: ["unknown_dependency"],
        16: ["dependency_cycle"],
    }


def test_preserves_nulls_ties_duplicates_and_long_texts(formatted):
    def get_contents(conv_id):
        return [
            message["content"]
            for message in json.loads(formatted[conv_id].json)["messages"]
        ]

    assert get_contents(20) == [None, "x" * 2_000_000, None]
    assert get_contents(21)[0] == "first" and sorted(get_contents(21)[1:]) == [
        "same",
        "same",
        "tie",
    ]
    assert [(formatted[n].n_messages, formatted[n].n_calls) for n in (14, 16)] == [
        (4, 2),
        (3, 2),
    ]
    assert all(
        canonical_json(parse_json(row.json)) == row.json for row in formatted.values()
    )


def test_splits_large_conversation_into_ordered_parts(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    large_conversation = [
        row
        for n in range(1000)
        for row in (
            make_tool_call_turn(n, make_ping_call(f"c{n}")),
            make_tool_result_turn(-n, f"c{n}", f"{n}"),
        )
    ]
    parts_df = format_conversations(
        make_conversation_log_df(
            spark, {1: large_conversation, 2: [make_message_turn(1, "hi")]}
        ),
        TOOLS,
        300,
    )
    rows = parts_df.filter("conv_id = 1 AND valid").orderBy("part").collect()
    assert [(row.part, row.n_calls) for row in rows] == [
        (part, 100) for part in range(10)
    ]
    contents = [
        message["content"]
        for row in rows
        for message in json.loads(row.json)["messages"]
    ]
    assert contents == [content for n in range(1000) for content in (None, f"{n}")]
    assert "ShuffledHashJoin" in get_query_plan(parts_df)


def generate_random_conversation(seed):
    """Generate a conversation from small pools of turn numbers and IDs to produce ties, duplicates, orphans and cycles."""
    rng = random.Random(seed)
    call_ids = ["a", "b", "c", "d", "", None]
    rows = []
    for _ in range(rng.randint(1, 8)):
        turn = rng.choice([None, 1, 2, 3])
        role = rng.choice(["user", "assistant", "tool", None])
        calls = [
            make_ping_call(*rng.choices(call_ids, k=2))
            for _ in range(rng.choice([0, 0, 1, 3]))
        ]
        tool_call_id = rng.choice([None, rng.choice(call_ids)])
        rows += [
            (turn, role, rng.choice(["x", "é", None]), calls, tool_call_id)
        ] * rng.randint(1, 2)
    return rows


def test_single_task_linking_matches_distributed_linking(spark):
    random_conversations = {
        seed: generate_random_conversation(seed) for seed in range(100, 700)
    }
    log_df = make_conversation_log_df(spark, CONVERSATIONS | random_conversations)
    distributed_df = tool_calls._format_in_parts(
        tool_calls.link_tool_calls(log_df, TOOLS), 1000
    )
    assert values(format_conversations(log_df, TOOLS).drop("valid")) == values(
        distributed_df
    )


@pytest.mark.parametrize("conversations", [{}, {1: [make_message_turn(1, "hi")]}])
def test_handles_missing_tool_columns_and_empty_input(spark, conversations):
    log_df = make_conversation_log_df(spark, conversations).drop(
        "tool_calls", "tool_call_id"
    )
    actual = [row.json for row in format_conversations(log_df, {}).collect()]
    assert actual == ['{"messages":[{"content":"hi","role":"user"}]}'] * len(
        conversations
    )


@settings(database=None)
@given(st.lists(st.sets(st.integers(0, 5), max_size=2), min_size=6, max_size=6))
def test_dependency_levels_match_longest_path(dependencies):
    def longest_path(call, max_depth=6):
        return (
            max(
                (1 + longest_path(n, max_depth - 1) for n in dependencies[call]),
                default=0,
            )
            if max_depth
            else 0
        )

    assert compute_dependency_levels(dependencies) == [
        longest_path(n) if longest_path(n) < 6 else None for n in range(6)
    ]


def test_equal_values_have_same_canonical_form():
    json_texts = [
        '{"b": [1e2, -0.0, 0.50], "a": "\\u00e9"}',
        '{"a":"é","b":[100,0,0.5]}',
    ]
    assert {canonical_json(parse_json(text)) for text in json_texts} == {json_texts[1]}


@pytest.mark.parametrize(
    "text",
    [
        '{"a":1,"a":2}',
        "NaN",
        "1e999",
        '"\\ud800"',
        '{"\\ud800":1}',
        "[" * 200 + "]" * 200,
        "[" * 99_999,
    ],
    ids=lambda text: text[:14],
)
def test_rejects_json_without_canonical_form(text):
    with pytest.raises(ValueError):
        parse_json(text)


@pytest.mark.parametrize(
    "value, schema, broken",
    [
        (True, {"type": "integer", "enum": [1]}, ["$: type", "$: enum"]),
        (None, {"type": ["string", "null"], "minLength": 1, "const": None}, []),
        (3, {"exclusiveMinimum": 3, "maximum": 3}, ["$: exclusiveMinimum"]),
        ("ab", {"pattern": "^b", "maxLength": 1}, ["$: pattern", "$: maxLength"]),
        (
            [1, "x"],
            {"items": {"type": "number"}, "minItems": 3},
            ["$: minItems", "$[1]: type"],
        ),
        (
            {"b": 1},
            {"required": ["a"], "additionalProperties": False},
            ["$.a: required", "$.b: not allowed"],
        ),
        (1.5, {"anyOf": [{"type": "integer"}, {"minimum": 2}]}, ["$: anyOf"]),
    ],
)
def test_reports_schema_keyword_violations(value, schema, broken):
    check_schema(schema)
    assert list(iter_violations(value, schema)) == broken


def test_rejects_unsupported_schema_keyword():
    with pytest.raises(ValueError, match="prefixItems"):
        check_schema({"properties": {"a": {"prefixItems": []}}})


RECURSIVE_SCHEMA = {
    "$ref": "#/$defs/node",
    "$defs": {
        "size": {"allOf": [{"type": "integer"}, {"minimum": 0}]},
        "node": {
            "properties": {
                "size": {"$ref": "#/$defs/size"},
                "below": {"items": {"$ref": "#"}},
            }
        },
    },
}
ONE_OF_SCHEMA = {
    "oneOf": [{"properties": {"kind": {"const": kind}}} for kind in ("a", [1])]
}


@pytest.mark.parametrize(
    "value, schema, broken",
    [
        ({"size": 1, "below": [{"below": [{"size": 0}]}]}, RECURSIVE_SCHEMA, []),
        (
            {"below": [{"below": [{"size": -1}]}]},
            RECURSIVE_SCHEMA,
            ["$.below[0].below[0].size: minimum"],
        ),
        ({"kind": "a"}, ONE_OF_SCHEMA, []),
        ({"kind": [1]}, ONE_OF_SCHEMA, []),
        ({"kind": ...}, ONE_OF_SCHEMA, []),
        ({"kind": [True]}, ONE_OF_SCHEMA, ["$: oneOf"]),
        ({}, ONE_OF_SCHEMA, ["$: oneOf"]),
    ],
)
def test_validates_refs_and_schema_composition(value, schema, broken):
    check_schema(schema)
    assert list(iter_violations(value, schema)) == broken


@pytest.mark.parametrize(
    "schema",
    [
        {"$ref": "#/$defs/absent"},
        {"items": {"$ref": "other.json"}},
        {"anyOf": [{"$ref": "#"}]},
        {"$defs": {"unused": {"contains": True}}},
    ],
)
def test_rejects_invalid_or_circular_refs(schema):
    with pytest.raises(ValueError):
        check_schema(schema)
