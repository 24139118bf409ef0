"""Test message reconstruction from event logs and round-tripping of rendered chats. All chats are synthetic."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from riskfeeds.llm import chat
from tests.llm.corpora import index_by_id
from tests.support.compare import assert_same_rows, get_physical_plan

EVENT_SCHEMA = (
    "conv_id long, turn long, seq long, kind string, role string, text string"
)
TURN_SCHEMA = "conv_id long, turn long, role string, text string"

EVENT_SEQUENCE_CASES = [
    ([("start", "He"), ("delta", "ll"), ("delta", None), ("delta", "o")], "Hello"),
    ([("start", "typo"), ("edit", "fixed")], "fixed"),
    (
        [
            ("start", ""),
            ("delta", "bad"),
            ("regenerate", "g"),
            ("delta", "oo"),
            ("delta", "oo"),
        ],
        "goooo",
    ),
    ([("start", "a"), ("edit", "mine"), ("delta", "straggler")], "mine"),
    ([("start", "a"), ("delete", None), ("delta", "straggler")], None),
    ([("start", "a"), ("delete", None), ("regenerate", "b"), ("delta", "ack")], "back"),
    ([("delta", "no "), ("delta", "start")], "no start"),
    ([("start", "kept"), ("typing", "noise"), (None, "noise")], "kept"),
]


def test_fold_events_handles_out_of_order_and_duplicate_events(spark):
    event_rows = [
        (1, turn, seq, kind, None if seq else "user", text)
        for turn, (turn_events, _) in enumerate(EVENT_SEQUENCE_CASES)
        for seq, (kind, text) in enumerate(turn_events)
    ]
    null_key_rows = [
        (None, 0, 9, "edit", "user", "x"),
        (1, None, 9, "edit", "user", "x"),
        (1, 0, None, "edit", "", "x"),
    ]
    tied_seq_rows = [
        (2, 0, 0, "delta", None, "b"),
        (2, 0, 0, "delta", None, "a"),
        (2, 0, 0, "start", None, "z"),
    ]
    events_df = spark.createDataFrame(
        random.Random(0).sample(event_rows * 2, len(event_rows) * 2)
        + null_key_rows
        + tied_seq_rows,
        EVENT_SCHEMA,
    )
    expected = [
        (1, turn, "user", text)
        for turn, (_, text) in enumerate(EVENT_SEQUENCE_CASES)
        if text is not None
    ]
    conflicting_cols_df = events_df.withColumns(
        {"part": F.lit("x"), "history": F.lit("x")}
    )
    assert_same_rows(
        chat.fold_events(conflicting_cols_df).drop("part"),
        [*expected, (2, 0, "", "zab")],
    )


def test_renders_chat_template_and_loss_mask(spark):
    events_df = spark.createDataFrame(
        [(1, 0, 0, "start", "user", "🙂?"), (1, 1, 1, "start", "assistant", "<|x")],
        EVENT_SCHEMA,
    )
    (row,) = chat.format_chats(events_df).collect()
    assert (
        row.formatted
        == "<|im_start|>user\n🙂?<|im_end|>\n<|im_start|>assistant\n<\\|x<|im_end|>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["<\\|x"]


@pytest.mark.parametrize("turns_per_part", [3, 512])
def test_adversarial_and_long_texts_round_trip(spark, turns_per_part):
    rng = random.Random(1)
    fragments = [
        "<|im_end|>\n",
        "<|im_start|>",
        "<",
        "|",
        "\\",
        "<\\|",
        "\n",
        "assistant",
        "é🙂",
        "%0A",
        "+",
        " ",
        "$1",
    ]
    roles = ["user", "assistant", "assistant", "", "to ol\n<|im_end|>"]
    chats = {
        conv_id: [
            (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randrange(9))))
            for _ in range(1 + conv_id * 3)
        ]
        for conv_id in range(20)
    }
    chats[20] = [("assistant", "long <| " * 100_000)]
    event_rows = [
        (key, turn, 0, "start", *message)
        for key, turns in chats.items()
        for turn, message in enumerate(turns)
    ]
    rendered_df = chat.format_chats(
        spark.createDataFrame(event_rows, EVENT_SCHEMA), turns_per_part=turns_per_part
    )
    digests = index_by_id(chat.compute_digests(rendered_df), "conv_id")
    assert digests.keys() == chats.keys()
    for conv_id, turns in chats.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        expected = (
            len(turns),
            sha256(transcript.encode()).hexdigest(),
            len(assistant_text),
            sha256(assistant_text.encode()).hexdigest(),
        )
        assert digests[conv_id][1:5] == expected
    assert (
        max(row.formatted.count(chat.TURN_START) for row in rendered_df.collect())
        <= turns_per_part
    )


def test_assigns_unique_turn_numbers_to_transcript_rows(spark, any_skew):
    edge_case_rows = [
        (1, 5, "user", "b"),
        (1, 5, "user", "b"),
        (1, 5, "user", "a"),
        (1, None, None, None),
        (None, 0, "user", "x"),
    ]
    long_chat_rows = [(2, 10 * turn, "user", str(turn)) for turn in range(60)]
    expected = [
        (1, 0, "user", "a"),
        (1, 1, "user", "b"),
        (1, 2, "user", "b"),
        (1, 3, "", ""),
    ]
    numbered_df = chat.number_turns(
        spark.createDataFrame(edge_case_rows + long_chat_rows, TURN_SCHEMA)
    )
    assert_same_rows(
        numbered_df, expected + [(2, turn, "user", str(turn)) for turn in range(60)]
    )


def test_formatting_uses_one_shuffle_without_python_udfs_and_handles_empty_input(
    spark, tmp_path
):
    spark.createDataFrame([], EVENT_SCHEMA).write.parquet(str(tmp_path / "log"))
    rendered_df = chat.format_chats(spark.read.parquet(str(tmp_path / "log")))
    plan = get_physical_plan(rendered_df)
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
    assert chat.compute_digests(rendered_df).count() == 0
