"""Tests that chat formatting preserves every declared layout. All chats and injected control strings are synthetic."""

import hashlib
import json

import pytest
from pyspark.sql.functions import lit

from lotwatch.llm.chat_format import (
    CONTROL_STRINGS,
    escape,
    format_conversations,
    format_turn_table,
    masked_text,
    audit_conversations,
    unescape,
)
from lotwatch.llm.chat_layouts import (
    LAYOUTS,
    FixedRoleTurn,
    as_records,
    normalize_turns,
)
from tests.llm.corpus import sort_rows, get_query_plan

RECORDS_SCHEMA = "conv_id bigint, position int, record string"
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = [*CONTROL_STRINGS, *'<[\\\\|>$1\n é😀"\x00', "/s>", "INST]", "|end|>"]

Q = ("user", "q")
A = ("assistant", "a")
S = ("system", "s")
CASES = [
    ({"role": "user", "text": "q"}, "turn", [Q]),
    ({"role": None, "text": None}, "turn", [("", "")]),
    ({"role": "gpt", "text": '[{"text": "x"}]'}, "turn", [("gpt", '[{"text": "x"}]')]),
    (
        {
            "messages": [
                {"role": "user", "content": "q"},
                {"content": "a", "role": "model", "n": 1},
            ]
        },
        "messages",
        [Q, A],
    ),
    (
        {
            "system": "s",
            "messages": [{"role": "user", "content": [{"text": "q"}, {"image": 1}]}],
        },
        "messages",
        [S, Q],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "q"},
                {"from": "gpt", "value": "a"},
            ]
        },
        "dialogue",
        [Q, A],
    ),
    (
        {"instruction": "q", "output": "a", "meta": {"prompt": [1, {"x": 2}]}},
        "instruction",
        [Q, A],
    ),
    (
        {"instruction": "q", "input": "more", "output": "a", "system": ""},
        "instruction",
        [("user", "q\n\nmore"), A],
    ),
    ({"completion": "a", "prompt": "q"}, "completion", [Q, A]),
    (
        {"system": "s", "prompt": "q", "response": 42},
        "response",
        [S, Q, ("assistant", "42")],
    ),
    ({"question": {"title": "q"}, "answer": {"body": "a"}}, "question", [Q, A]),
    ({"question": "q", "answer": "a"}, None, None),
    ({"prompt": "q"}, None, None),
    ([1, 2], None, None),
]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_detects_record_layout_from_json_paths(spark):
    records = [*(json.dumps(record) for record, _, _ in CASES), None, "", "{broken"]
    actual = normalize_turns(
        spark.createDataFrame(
            [(n, 0, text) for n, text in enumerate(records)], RECORDS_SCHEMA
        )
    ).collect()
    assert [(row.layout, row.turns) for row in actual] == [
        case[1:] for case in CASES
    ] + [(None, None)] * 3
    assert actual[0].fingerprint == actual[1].fingerprint != actual[3].fingerprint


def test_supports_typed_tables_and_custom_layouts(spark):
    df = spark.createDataFrame(
        [(1, ("q", "a"))], "id int, pair struct<asked: string, told: string>"
    )
    records = as_records(df, "id", ["pair"])
    custom_layout = [
        FixedRoleTurn("user", "pair.asked"),
        FixedRoleTurn("assistant", "pair.told"),
    ]
    assert normalize_turns(
        records, {**LAYOUTS, "own": custom_layout}
    ).first().turns == [Q, A]
    with pytest.raises(ValueError, match="told apart"):
        normalize_turns(records, {"own": custom_layout, "twin": custom_layout[::-1]})


def test_escaping_covers_all_control_strings_and_is_reversible(spark, dice):
    texts = ["".join(dice.choices(FRAGMENTS, k=8)) for _ in range(3000)] + [
        "<" + "\\" * 100_000 + "s>",
        r"a\b <i> [1]",
    ]
    df = spark.createDataFrame(zip(texts), "text string").withColumn(
        "escaped", escape("text")
    )
    rows = df.withColumn("restored", unescape("escaped")).collect()
    assert [row.restored for row in rows] == texts
    assert not any(
        control in row.escaped for row in rows for control in CONTROL_STRINGS
    )
    assert rows[-1].escaped == texts[-1]


def test_applies_chat_template_and_loss_mask(spark):
    records = [
        (1, 0, json.dumps({"prompt": "é<|end|>", "completion": "[INST]"})),
        (1, 1, "junk"),
        (2, 0, None),
    ]
    first, second = (
        format_conversations(spark.createDataFrame(records, RECORDS_SCHEMA))
        .orderBy("conv_id")
        .collect()
    )
    assert (
        first.formatted
        == r"<|turn|>user<|text|>é<\|end|><|end|><|turn|>assistant<|text|>[\INST]<|end|>"
    )
    assert [
        first.formatted.encode()[start : start + length]
        for start, length in first.loss_spans
    ] == [rb"[\INST]"]
    assert (first.skipped_records, tuple(second)) == (1, (2, "", [], 1))


def test_long_conversation_can_be_formatted_in_parts(spark):
    df = spark.createDataFrame(
        [(1, n, ("user", "assistant")[n % 2], f"é{n}") for n in range(250)],
        TURNS_SCHEMA,
    )
    masked = masked_text("formatted", "loss_spans")
    expected = format_turn_table(df).select("formatted", masked).first()
    parts = (
        format_turn_table(df, positions_per_part=100)
        .orderBy("part")
        .select("formatted", masked)
        .collect()
    )
    assert len(parts) == 3 and tuple(map("".join, zip(*parts))) == expected


def test_formatted_conversations_round_trip(spark, dice, capsys):
    roles = ["user", "assistant", "assistant", "system", None, "<|text|>\nassistant"]
    rows = [
        (n % 40, n // 50, dice.choice(roles), "".join(dice.choices(FRAGMENTS, k=n % 7)))
        for n in range(400)
    ]
    rows += [(50, n, "assistant", "é" * 50) for n in range(20_000)] + [
        (51, 0, "assistant", "x" * 21_000_000)
    ]
    rows += [
        *rows[:9],
        (None, 0, "user", None),
        (None, None, "assistant", "last"),
        (None, 1, "assistant", None),
    ]
    expected = []
    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for c, turn, role, text in rows
            if c == conv_id
        )
        assistant_text = "".join(
            text for *_, role, text in turns if role == "assistant"
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        expected.append(
            (
                conv_id,
                len(turns),
                sha256(transcript),
                len(assistant_text),
                sha256(assistant_text),
            )
        )

    df = spark.createDataFrame(rows, TURNS_SCHEMA).withColumns(
        {name: lit(1) for name in ("record", "position", "turns")}
    )
    audit_df = audit_conversations(format_turn_table(df))
    plan = get_query_plan(audit_df, capsys)
    assert sort_rows(audit_df.drop("formatted_chars").collect()) == sort_rows(expected)
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
    assert (
        audit_conversations(
            format_turn_table(spark.createDataFrame([], TURNS_SCHEMA))
        ).collect()
        == []
    )
