"""Test that CLI commands pass their options to the operators and write output files. All input is synthetic."""

import numpy as np
import pytest

from riskfeeds.llm.cli import main
from riskfeeds.llm.plans import SUBWORDS
from riskfeeds.llm.token_shards import read_sequences
from riskfeeds.llm.tokens import vocabulary_path
from tests.llm.corpora import replace_random_words, create_corpus_df, generate_prose

CORPUS = {
    1: generate_prose(1, 90),
    2: replace_random_words(generate_prose(1, 90), 0, 3),
    3: "too short",
}


@pytest.fixture
def run(spark, tmp_path):
    """Provide a CLI runner that expands ``@name`` to ``tmp_path/name`` and returns a reader for output columns."""
    create_corpus_df(spark, CORPUS).write.parquet(f"{tmp_path}/docs")

    def run_command(command, **tables):
        for name, query in tables.items():
            spark.sql(query).write.parquet(f"{tmp_path}/{name}")
        main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
        return lambda column: sorted(
            row[0]
            for row in spark.read.parquet(f"{tmp_path}/out").select(column).collect()
        )

    return run_command


@pytest.mark.parametrize(
    "command, tables, kept",
    [
        ("rules @docs @out", {}, [1, 2]),
        ("near-copies @docs @out --threshold 0.6", {}, [1, 3]),
        (
            "decontaminate @docs @out --benchmark @items",
            {"items": "SELECT 1 item_id, 'Short' text"},
            [1, 2],
        ),
        (
            "classify @docs @out --labels @labels",
            {"labels": "SELECT 1 doc_id, 0 quality, 0 toxic"},
            [],
        ),
    ],
    ids=["rules", "near-copies", "decontaminate", "classify"],
)
def test_filter_commands_keep_expected_documents(run, command, tables, kept):
    assert run(command, **tables)("doc_id") == kept


def test_repeats_removes_duplicate_substrings(run):
    texts = run("repeats @docs @out --min-bytes 20")("text")
    assert CORPUS[1] in texts and sum(map(len, texts)) < 1.2 * len(CORPUS[1])


def test_score_counts_known_tokens(run):
    assert run(
        f"score @docs @out --training @docs --pieces {vocabulary_path(SUBWORDS)}"
    )("n_known") == [3, 91, 91]


def test_chats_renders_event_log(run):
    read_column = run(
        "chats @log @out",
        log="SELECT 1 conv_id, 0 turn, 0 seq, 'start' kind, 'user' role, 'hi' text",
    )
    assert read_column("formatted") == ["<|im_start|>user\nhi<|im_end|>\n"]


def test_pack_and_shards_write_same_tokens(run, tmp_path, tokenizer_path):
    options = f"--tokenizer {tokenizer_path} --end-id 50256 --length 999"
    (packed,) = run(f"pack @docs @out {options}")("ids")
    run(f"shards @docs @shards {options}")
    ((sequence,),) = read_sequences(f"{tmp_path}/shards")
    assert len(sequence) == 999 and sorted(sequence[: len(packed) // 4]) == sorted(
        np.frombuffer(packed, "<u4")
    )


def test_warc_round_trip(run):
    run(
        "write-warc @pages @warc --captured-at 2024-05-01T12:00Z",
        pages="SELECT 1 page_id, 'urn:a' url, 'hi' html",
    )
    assert run("read-warc @warc @out")("payload") == [b"hi"]
