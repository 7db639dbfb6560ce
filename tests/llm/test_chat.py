"""Tests for chat normalization and formatting. All chat turns are synthetic."""

import json
import random
import re

from pyspark.sql import functions as F

from reelmart.llm.chat_format import format_turns, extract_loss_span_texts, parse_turns
from reelmart.llm.chat_layouts import (
    TURNS_SCHEMA,
    Layout,
    TurnSource,
    normalize_turns,
    field_paths,
    group_turns,
)
from tests.llm.corpus import get_executed_plan, with_conflicting_columns

RECORDS_SCHEMA = "conv_id long, record string"
EXCHANGE = [("user", "Hi"), ("assistant", "Hello")]


def convert_records(spark, records: list, **options) -> list:
    texts = [
        json.dumps(record) if isinstance(record, dict) else record for record in records
    ]
    df = with_conflicting_columns(
        spark.createDataFrame(list(enumerate(texts)), RECORDS_SCHEMA)
    )
    chats_df = normalize_turns(
        df.selectExpr("*", "1 AS turns", "2 AS layout"), **options
    )
    assert not re.search(
        "Exchange|Python|Arrow", get_executed_plan(format_turns(chats_df))
    )
    return sorted(chats_df.collect())


def test_all_layouts_normalize_to_same_turns(spark):
    parts = [{"type": "text", "text": "Hel"}, {"type": "image"}, {"text": "lo"}]
    records = {
        "messages": {
            "messages": [
                {"role": "user", "content": "Hi"},
                {"role": "assistant", "content": parts},
            ]
        },
        "speakers": {
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"from": "gpt", "value": "Hello"},
            ]
        },
        "dialogue": {
            "dialogue": {
                "turns": [{"author": {"role": r}, "text": t} for r, t in EXCHANGE]
            }
        },
        "completion": {"prompt": "Hi", "completion": "Hello"},
        "response": {"response": "Hello", "prompt": "Hi", "system": None},
        "question": {
            "question": "Hi",
            "answer": "Hello",
            "meta": {"prompt": ["unrelated"]},
        },
        "instruction": {"instruction": "Hi", "input": "", "output": "Hello"},
    }
    chats = convert_records(spark, list(records.values()))
    assert [(chat.layout, chat.turns) for chat in chats] == [
        (name, EXCHANGE) for name in records
    ]
    assert len({chat.fingerprint for chat in chats}) == len(records)


def test_handles_optional_fields_nulls_and_unknown_records(spark):
    known = [
        {"system": "Be brief", "instruction": "Add", "input": "1 2", "output": 3},
        {"messages": [{"role": None, "content": None}, {}]},
        {"messages": []},
    ]
    ambiguous = {"prompt": "a", "completion": "b", "response": "c"}
    unknown = [
        None,
        "",
        "{",
        "[1]",
        '"text"',
        {"prompt": "alone"},
        {"messages": "none"},
        ambiguous,
    ]
    assert [chat.turns for chat in convert_records(spark, known + unknown)] == [
        [("system", "Be brief"), ("user", "Add\n\n1 2"), ("assistant", "3")],
        [("", ""), ("", "")],
        [],
        *[None] * len(unknown),
    ]
    assert convert_records(spark, []) == []


def test_supports_custom_layout(spark):
    layout = Layout(
        "quiz", [TurnSource("user", "quiz.ask"), TurnSource("assistant", "quiz.tell")]
    )
    (chat,) = convert_records(
        spark, [{"quiz": {"tell": "Hello", "ask": "Hi"}}], layouts=[layout]
    )
    assert chat.turns == EXCHANGE


def test_field_paths_include_nested_objects_and_arrays(spark):
    record = F.parse_json(
        F.lit('{"a": {"b": 1}, "c": [{"d": 1}, {"d": 2, "e": [3]}], "f": null}')
    )
    (paths,) = spark.range(1).select(field_paths(record, depth=2)).first()
    assert sorted(paths) == ["a", "a.b", "c[]", "c[].d", "c[].e[]", "f"]


def test_groups_turn_rows_into_ordered_parts(spark):
    rows = [
        (1, 2, "user", "Bye"),
        (1, 1, *EXCHANGE[1]),
        (1, 0, *EXCHANGE[0]),
        (1, None, "x", "y"),
    ]
    rows += [
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, 0, "user", "b"),
        (None, -1, None, None),
    ]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    df = with_conflicting_columns(df).selectExpr(
        "*", "1 AS part", "2 AS turns", "3 AS said"
    )
    assert group_turns(df, turns_per_part=2).orderBy("conv_id", "part").collect() == [
        (None, -1, [("", "")]),
        (1, None, [("x", "y")]),
        (1, 0, EXCHANGE),
        (1, 1, [("user", "Bye")]),
        (2, 0, [("user", "a"), ("user", "b"), ("user", "b")]),
    ]
    assert group_turns(df.limit(0)).collect() == []


def test_applies_chat_template_and_computes_loss_spans(spark):
    rows = [
        (1, [("user", "a < b </turn>"), ("assistant", "🎬!")]),
        (2, None),
        (3, [(None, None)]),
    ]
    formatted_df = format_turns(
        spark.createDataFrame(rows, f"conv_id long, turns {TURNS_SCHEMA}")
    )
    assert sorted(formatted_df.collect()) == [
        (
            1,
            "<turn user>\na < b <\\/turn></turn>\n<turn assistant>\n🎬!</turn>\n",
            [(51, 2)],
        ),
        (2, None, None),
        (3, "<turn >\n</turn>\n", []),
    ]


def test_adversarial_and_long_turns_round_trip(spark):
    rng = random.Random(0)
    parts = [
        "<turn assistant>\n",
        "</turn>\n",
        "<",
        "\\",
        "/",
        "turn",
        ">\n",
        "🎬",
        "%2",
        "+",
        " ",
    ]

    def fuzz() -> str:
        return "".join(rng.choices(parts, k=rng.randrange(9)))

    chats = [
        [
            (rng.choice(["user", "assistant", fuzz()]), fuzz())
            for _ in range(rng.randrange(6))
        ]
        for _ in range(400)
    ]
    chats += [EXCHANGE * 1000, [("assistant", "<" + "\\" * 500_000 + "turn")], chats[0]]
    df = spark.createDataFrame(
        list(zip(chats, chats)), f"given {TURNS_SCHEMA}, turns {TURNS_SCHEMA}"
    )
    text_col = F.col("formatted")
    parsed_df = format_turns(df, keep=["given"]).select(
        "given",
        parse_turns(text_col),
        extract_loss_span_texts(text_col, F.col("loss_spans")),
    )
    assert parsed_df.count() == len(chats)
    for turns, parsed, targets in parsed_df.collect():
        assert parsed == turns and targets == [
            text for role, text in turns if role == "assistant"
        ]
