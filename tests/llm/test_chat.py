"""Tests for chat layouts, formatting and round-trip parsing. All conversations are synthetic."""

from __future__ import annotations

import json
import random
import re

import pytest
from pyspark.sql import functions as F

from revledger.llm.chat import ChatTemplate, format_conversations
from revledger.llm.chat_layouts import (
    FieldSource,
    Layout,
    to_json_records,
    normalize_turns,
    profile_layouts,
)
from revledger.llm.queries import conversation_digests
from tests.compare import collect_tuples, get_physical_plan
from tests.llm.brute_force import sha256

RECORDS = "conv_id long, turn long, record string"
TURNS = "conv_id long, turn long, role string, text string"
EXCHANGE = [("user", "Hi"), ("assistant", "Hello")]
PARTS = [{"text": "H"}, {"text": "i"}]

FORMAT_CASES = [
    (
        {
            "messages": [
                {"role": "user", "content": "Hi"},
                {"content": "Hello", "role": "assistant"},
            ]
        },
        EXCHANGE,
    ),
    (
        {
            "messages": [
                {"role": "user", "content": PARTS},
                {"role": "assistant", "content": "Hello"},
            ]
        },
        EXCHANGE,
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"from": "gpt", "value": "Hello"},
            ]
        },
        EXCHANGE,
    ),
    (
        {"instruction": "Hi", "input": "", "output": "Hello", "text": "ignored"},
        EXCHANGE,
    ),
    (
        {"instruction": "Add", "context": "1 1", "response": 2},
        [("user", "Add\n\n1 1"), ("assistant", "2")],
    ),
    (
        {"system": "Be brief", "prompt": "Hi", "completion": "Hello"},
        [("system", "Be brief"), *EXCHANGE],
    ),
    (
        {"question": '{"role": 1}', "answer": None},
        [("user", '{"role": 1}'), ("assistant", "")],
    ),
    ({"role": None, "text": None}, [("", "")]),
    ({"title": "no conversation"}, None),
    ([1, 2], None),
]


def test_layouts_normalize_to_common_turn_schema(spark):
    payloads = [*(json.dumps(record) for record, _ in FORMAT_CASES), "{cut off", None]
    records_df = spark.createDataFrame(
        [(conv_id, 0, payload) for conv_id, payload in enumerate(payloads)], RECORDS
    )
    records_df = records_df.withColumns(
        {name: F.lit(name) for name in ("parsed", "fingerprint", "layout", "paths")}
    )
    actual = [
        row.turns for row in normalize_turns(records_df).orderBy("conv_id").collect()
    ]
    assert actual == [*(turns for _, turns in FORMAT_CASES), None, None]
    unmapped_df = format_conversations(records_df).filter("n_unmapped > 0")
    assert (
        collect_tuples(unmapped_df.select("formatted", "loss_spans", "n_unmapped"))
        == [("", [], 1)] * 4
    )


def test_fingerprint_ignores_key_order_and_values_and_matches_custom_layout(spark):
    payloads = [
        '{"qa": {"q": "a", "a": "b"}, "tags": [{"x": 1}]}',
        '{"tags": [{"x": 2}, {}], "qa": {"a": 1, "q": null}}',
    ]
    records_df = spark.createDataFrame(
        [(1, turn, payload) for turn, payload in enumerate(payloads)], RECORDS
    )
    layouts = [
        Layout(
            "nested", [FieldSource("user", "qa.q"), FieldSource("assistant", "qa.a")]
        )
    ]
    (profile,) = profile_layouts(records_df, layouts).collect()
    assert (profile.paths, profile.n_records, profile.layout) == (
        ["qa", "qa.a", "qa.q", "tags", "tags[].x"],
        2,
        "nested",
    )
    assert normalize_turns(records_df, layouts).filter("turn = 0").first().turns == [
        ("user", "a"),
        ("assistant", "b"),
    ]


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("<|im_start|>", "<|im_sep|>", "<|im_end|>\n")],
)
def test_formatting_round_trips_arbitrary_text(spark, template):
    rng = random.Random(5)
    fragments = [
        "\\",
        "<",
        "\\E",
        "\n",
        "😀",
        "<\\/turn>",
        "x" * 700,
        template.opening,
        template.separator,
        template.closing,
    ]
    roles = ["user", "assistant", "assistant", template.closing + "\\"]
    turns = [
        (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randrange(9))))
        for _ in range(400)
    ]
    turns_df = spark.createDataFrame(
        [(i % 4, i, *turn) for i, turn in enumerate(turns)], TURNS
    )
    parsed_df = format_conversations(to_json_records(turns_df), template).select(
        "conv_id",
        template.turns_of(F.col("formatted")),
        template.texts_under(F.col("formatted"), F.col("loss_spans")),
    )
    expected = [
        (
            conv_id,
            turns[conv_id::4],
            [text for role, text in turns[conv_id::4] if role == "assistant"],
        )
        for conv_id in range(4)
    ]
    assert collect_tuples(parsed_df.orderBy("conv_id")) == expected


def test_edge_case_turns_and_multipart_conversation(spark):
    edge_case_turns = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
    ]
    long_conversation = [(2, turn, "assistant", str(turn)) for turn in range(9000)]
    turns_df = spark.createDataFrame(
        [*edge_case_turns, *long_conversation, (None, 0, "assistant", "é" * 300_000)],
        TURNS,
    )
    turns_df = turns_df.withColumns(
        {name: F.lit(1) for name in ("record", "part", "said", "end")}
    )
    parts = (
        format_conversations(to_json_records(turns_df))
        .filter("conv_id = 2")
        .orderBy("part")
        .collect()
    )
    unsplit = (
        format_conversations(to_json_records(turns_df), turns_per_part=None)
        .filter("conv_id = 2")
        .first()
    )
    assert (
        len(parts) == 3
        and "".join(part.formatted for part in parts) == unsplit.formatted
    )
    plan = get_physical_plan(conversation_digests(turns_df))
    assert len(re.findall(r"Exchange hashpartitioning\(conv_id#\w+, part#", plan)) == 2
    assert "Python" not in plan and "Arrow" not in plan
    assert (
        get_physical_plan(conversation_digests(turns_df.filter("turn < 100"))).count(
            "Exchange hashpartitioning"
        )
        == 1
    )

    digests = {row.conv_id: row for row in conversation_digests(turns_df).collect()}
    assert digests[1][1:5] == (
        5,
        sha256("user\na\nuser\na\nuser\nb\n\n\nuser\nlast\n"),
        0,
        sha256(""),
    )
    assert digests[2].loss_sha256 == sha256("".join(map(str, range(9000))))
    assert digests[2].turns_sha256 == sha256(
        "".join(f"assistant\n{turn}\n" for turn in range(9000))
    )
    assert (digests[2].n_turns, digests[2].formatted_chars) == (
        9000,
        len(unsplit.formatted),
    )
    assert digests[None][3:5] == (300_000, sha256("é" * 300_000))


def test_rejects_markers_vulnerable_to_injection():
    with pytest.raises(ValueError, match="marker"):
        ChatTemplate("### ", ": ", "\n\n")


def test_empty_input(spark):
    assert conversation_digests(spark.createDataFrame([], TURNS)).collect() == []
