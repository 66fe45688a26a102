"""Test the chat template layout and lossless round trips. All turns are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from holdfast.llm import jobs
from holdfast.llm.chat import ChatTemplate, audit_conversations, format_conversations
from holdfast.sources.tables import create_local_table
from tests.llm.brute_force import sha256
from tests.llm.corpus import get_optimized_plan, with_conflicting_columns
from tests.support import collect_by_key, read_input

ADVERSARIAL_FRAGMENTS = (
    "</s>",
    "\n",
    "<|",
    "|>",
    "<|more|>",
    "\\",
    "[INST]",
    "[/INST]",
    "<",
    "|",
    ">",
    "$1",
    "é😀",
    "ok ",
    "",
)


def make_turns_df(spark, rows):
    df = create_local_table(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return with_conflicting_columns(df).repartition(3)


def test_merges_consecutive_same_role_turns_and_limits_loss_spans_to_assistant(spark):
    rows = [
        (1, 2, "assistant", "B😀"),
        (1, 0, "user", "</s>[INST]"),
        (1, 1, "assistant", "A"),
        (1, 3, "user", None),
    ]
    (row,) = format_conversations(make_turns_df(spark, rows)).collect()
    assert (
        row.formatted
        == "<|user|>\n<\\/s>[\\INST]</s>\n<|assistant|>\nA<|more|>B😀</s>\n<|user|>\n</s>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["A", "B😀"]


def test_round_trips_adversarial_edge_case_and_oversized_conversations(spark):
    rng = random.Random(0)
    roles = ["user", "assistant", "assistant", "system", None, "<|x|>\n", "a<", ">\n"]

    def generate_turn(conv_id):
        text = rng.choice(
            [
                None,
                *["".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randrange(6)))] * 9,
            ]
        )
        return conv_id, rng.choice([None, *range(20)]), rng.choice(roles), text

    rows = [
        generate_turn(rng.choice([None, 0, 0, 0, 0, 0, 0, 0, *range(15)]))
        for _ in range(400)
    ]
    rows += [*rows[:30], (99, 0, "assistant", "very long </s> " * 50_000)]
    parts_df = format_conversations(make_turns_df(spark, rows), max_turns=25).cache()
    turn_counts = parts_df.select(
        "conv_id",
        F.size(ChatTemplate().read_turns(F.col("formatted"))).alias("n_turns"),
    ).collect()
    assert (
        max(row.n_turns for row in turn_counts) == 25
        and sum(row.conv_id == 0 for row in turn_counts) > 4
    )

    audit = collect_by_key(audit_conversations(parts_df), "conv_id")
    assert audit.keys() == {row[0] for row in rows}
    for conv_id, actual in audit.items():
        turns = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for row_conv_id, turn, role, text in rows
            if row_conv_id == conv_id
        )
        assistant_text = "".join(
            text for *_, role, text in turns if role == "assistant"
        )
        assert actual.turns_sha256 == sha256(
            "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        )
        assert (actual.n_turns, actual.loss_chars, actual.loss_sha256) == (
            len(turns),
            len(assistant_text),
            sha256(assistant_text),
        )


def test_job_formats_all_conversations_without_python_udfs(spark, sample_dir):
    transcripts_df = jobs.format_chat_transcripts(spark, sample_dir)
    rows = read_input(sample_dir, "conversations")
    formatted = collect_by_key(transcripts_df, "conv_id", "formatted")
    assert all(
        row["text"] in formatted[row["conv_id"]] for row in rows
    ) and "Python" not in get_optimized_plan(transcripts_df)


def test_empty_input_returns_no_conversations(spark):
    assert (
        audit_conversations(format_conversations(make_turns_df(spark, []))).collect()
        == []
    )


def test_rejects_marker_that_turn_text_could_inject():
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(separator="\n\n")
