"""Tests for the chat template. All turns, attachments and injection attempts are synthetic."""

from __future__ import annotations

from random import Random

from pyspark.sql import functions as F

from shopmill.llm import chat
from shopmill.llm.chat import (
    format_conversations,
    parse_turns,
    text_parts,
    extract_trained_text,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_jvm_only_plan,
    generate_text,
    with_extra_columns,
)
from tests.support import assert_rows, get_executed_plan, create_df

MESSAGE_SCHEMA = "conv_id long, turn long, role string"
MESSAGE_WITH_PARTS_SCHEMA = f"{MESSAGE_SCHEMA}, parts array<{chat.PART_SCHEMA}>"


def plain(spark, rows):
    messages_df = create_df(spark, rows, f"{MESSAGE_SCHEMA}, text string")
    return messages_df.withColumn("parts", text_parts(F.col("text")))


def collect_conversations(formatted_df):
    text = F.col("formatted")
    spans = F.col("loss_spans")
    rows = formatted_df.select(
        "conv_id", parse_turns(text), extract_trained_text(text, spans)
    ).collect()
    return {
        conv_id: (list(map(tuple, turns)), loss_text)
        for conv_id, turns, loss_text in rows
    }


def test_parts_become_ordered_placeholders_with_references_and_token_counts(spark):
    question = [
        {"type": "text", "text": "Sée"},
        {"type": "image", "uri": "a.png", "width": 56, "height": 57},
        {"type": "audio", "uri": "b.wav", "seconds": 1.01},
    ]
    answer = [
        {"type": "document", "uri": "c.pdf", "pages": 2},
        {"type": "text", "text": "<|image|>"},
        {"type": "image", "width": -1, "height": 5},
    ]
    rows = [(1, 1, "assistant", answer), (1, 0, "user", question)]
    [row] = format_conversations(
        create_df(spark, rows, MESSAGE_WITH_PARTS_SCHEMA)
    ).collect()
    assert row.formatted == (
        "<|turn|>user<|body|>Sée\n<|image|>\n<|audio|><|end|>\n"
        "<|turn|>assistant<|body|><|document|>\n<\\|image|>\n<|image|><|end|>\n"
    )
    assert row.attachments == [
        ("image", "a.png", 6, 25),
        ("audio", "b.wav", 26, 35),
        ("document", "c.pdf", 512, 77),
        ("image", None, 256, 101),
    ]
    assert (row.loss_spans, row.attachment_tokens) == ([(90, 100)], 800)


def test_arbitrary_text_and_roles_round_trip_with_control_tokens_escaped(spark):
    rng = Random(3)
    fragments = [
        *chat.CONTROL_STRINGS,
        chat.TURN,
        chat.BODY,
        chat.END,
        *"\\\\<|>[/s$1é\n ",
    ]

    def generate_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(12)))

    conversations = {
        conv_id: [
            (
                rng.choice(["user", "assistant", generate_fuzz_text()]),
                generate_fuzz_text(),
            )
            for _ in range(6)
        ]
        for conv_id in range(300)
    }
    conversations[-1] = [
        ("assistant", text)
        for text in (*EDGE_CASE_TEXTS[1:], generate_text(1, 150_000))
    ]
    conversations[-2] = [("assistant", str(turn)) for turn in range(5_000)]
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    formatted_df = format_conversations(plain(spark, rows))

    assert collect_conversations(formatted_df) == {
        conv_id: (turns, "".join(text for role, text in turns if role == "assistant"))
        for conv_id, turns in conversations.items()
    }
    for row in formatted_df.collect():
        assert row.formatted.count("<|") == 3 * len(conversations[row.conv_id])
        assert not any(control in row.formatted for control in chat.CONTROL_STRINGS[1:])


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
    ]
    rows += [(None, 0, None, None), *[(None, 1, "assistant", "z")] * 2]
    turns = [
        ("", ""),
        *[("assistant", "z")] * 2,
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    messages_df = with_extra_columns(
        plain(spark, rows), "segment", "formatted", "content"
    )
    assert collect_conversations(format_conversations(messages_df)) == {
        None: (turns, "zz")
    }


def test_treats_missing_and_unknown_parts_as_text(spark):
    parts_by_turn = [None, [], [None], [{"type": "video", "text": "clip"}]]
    rows = [(1, turn, "assistant", parts) for turn, parts in enumerate(parts_by_turn)]
    formatted_df = format_conversations(
        create_df(spark, rows, MESSAGE_WITH_PARTS_SCHEMA)
    )
    assert collect_conversations(formatted_df) == {
        1: ([("assistant", "")] * 3 + [("assistant", "clip")], "clip")
    }


def test_splits_long_conversation_into_segments(spark):
    messages_df = plain(spark, [(1, turn, "assistant", str(turn)) for turn in range(5)])
    segments_df = format_conversations(messages_df, turns_per_row=2)
    result_df = segments_df.select(
        "segment", extract_trained_text(F.col("formatted"), F.col("loss_spans"))
    )
    assert_rows(result_df, [(0, "01"), (1, "23"), (2, "4")])


def test_formatting_is_jvm_only_shuffles_once_and_handles_empty_input(
    spark, corpus_dir
):
    messages_df = spark.read.parquet(f"{corpus_dir}/conversations.parquet")
    formatted_df = format_conversations(
        messages_df.withColumn("parts", text_parts(F.col("text")))
    )
    assert_jvm_only_plan(formatted_df)
    assert get_executed_plan(formatted_df).count("Exchange") == 1
    assert format_conversations(plain(spark, [])).isEmpty()
