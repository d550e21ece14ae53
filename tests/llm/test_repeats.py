"""Tests for repeated passage detection against a brute-force set of all windows. All texts are synthetic."""

from __future__ import annotations

from os.path import commonprefix
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopmill.llm import bwt
from shopmill.llm.anchors import find_anchor_runs
from shopmill.llm.arrays import TextBatch
from shopmill.llm.repeats import _find_repeated_anchors, find_repeats, remove_repeats
from shopmill.session import with_settings
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    create_corpus_df,
    generate_text,
    with_extra_columns,
)
from tests.support import assert_rows, count_shuffled_rows

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"a", b"ab", b"\0", b"\xff", b"a" * 9])
).map(b"".join)


def assert_finds_all_repeats(spark, docs, min_length, **options):
    rows = (
        find_repeats(create_corpus_df(spark, docs), min_length, **options)
        .drop("text")
        .collect()
    )
    assert len(rows) == len(docs) and dict(rows) == brute_force.repeated_spans(
        docs, min_length
    )


@settings(max_examples=300, deadline=None, database=None)
@given(REPETITIVE_BYTES, st.integers(1, 20))
def test_lcp_array_matches_common_prefix_lengths_up_to_threshold(data, threshold):
    symbols = np.array([*(byte + 1 for byte in data), 0], np.uint16)
    suffix_array = bwt.build_suffix_array(symbols, threshold)
    prefixes = [data[offset : offset + threshold] for offset in suffix_array]
    assert prefixes == sorted(prefixes)
    expected = [0, *(len(commonprefix(pair)) for pair in zip(prefixes, prefixes[1:]))]
    assert (
        bwt.build_lcp_array(symbols[suffix_array - 1], threshold).tolist() == expected
    )


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(REPETITIVE_BYTES), st.integers(1, 9), st.integers(0, 9))
def test_runs_cover_each_window_once_and_equal_windows_share_an_anchor(
    texts, anchor_size, extra_bytes
):
    window_size = anchor_size + extra_bytes
    anchors = {}
    covered = []
    runs = find_anchor_runs(
        TextBatch.of(pa.array(texts, pa.binary())), window_size, anchor_size
    ).joined()
    for text_index, start, count, key in zip(*runs):
        for offset in range(start, start + count):
            assert (
                anchors.setdefault(
                    texts[text_index][offset : offset + window_size], key
                )
                == key
            )
            covered.append((text_index, offset))
    assert covered == [
        (i, offset)
        for i, text in enumerate(texts)
        for offset in range(len(text) - window_size + 1)
    ]


@pytest.mark.parametrize("length", [1, 12])
def test_finds_repeats_in_small_alphabet_texts(spark, length):
    rng = Random(length)
    texts = ["".join(rng.choices("aab é", k=rng.randrange(400))) for _ in range(150)]
    assert_finds_all_repeats(
        spark, list(zip(rng.sample(range(-99, 99), 150), texts)), length
    )


def test_handles_window_boundaries_and_edge_case_long_and_periodic_texts(spark):
    passage = generate_text(1, 40)
    long_text = generate_text(2, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        passage,
        passage[:99],
        passage[:100],
        passage[50:110],
        passage[110:170],
    ]
    texts += [f"{passage[:100]}{separator}{passage[-100:]}" for separator in ("", "|")]
    texts += [
        "z" * 100,
        "z" * 101,
        "y" * 101,
        "x" * 500_000,
        "na " * 50_000,
        long_text,
        long_text[77:] + "!",
    ]
    assert_finds_all_repeats(spark, list(enumerate(texts)), 100)


@pytest.mark.parametrize("block_bytes", [2_000, 2**19])
def test_finds_duplicate_documents_and_high_frequency_passages(
    shuffling_spark, block_bytes
):
    passage = generate_text(-1, 40)
    duplicate_text = generate_text(999, 80)
    text_factories = [
        lambda n: duplicate_text,
        lambda n: f"{generate_text(n, 20)} {passage} {n}",
        lambda n: generate_text(n, 30),
    ]
    docs = [
        (doc_id, text_factories[doc_id % 3](doc_id)) for doc_id in range(600, 1, -1)
    ]
    assert_finds_all_repeats(shuffling_spark, docs, 100, block_bytes=block_bytes)


def test_find_repeated_anchors_avoids_shuffling_a_row_per_text_per_task(spark):
    session = with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )

    def measure_shuffled_rows(num_texts: int) -> int:
        # Each text occurs twice, so all of its anchors are repeated.
        duplicate_text_expr = (
            "concat(sha2(string(id div 2), 512), sha2(string(id div 2), 384)) AS data"
        )
        texts_df = session.range(num_texts).selectExpr(
            "id AS key", duplicate_text_expr, "125 AS windows"
        )
        runs = find_anchor_runs(
            TextBatch.of(texts_df.toArrow()["data"].combine_chunks()), 100, 40
        )
        repeated_anchors_df = _find_repeated_anchors(texts_df, 100, 40)
        rows = repeated_anchors_df.collect()
        assert sorted(row.key for row in rows) == list(range(num_texts))
        actual = {(row.key, anchor) for row in rows for anchor in row.repeated}
        assert actual == set(zip(runs.owner, runs.anchor.astype(np.int32)))
        return count_shuffled_rows(repeated_anchors_df)

    assert measure_shuffled_rows(20_000) - measure_shuffled_rows(4_000) < 16_000


def test_remove_repeats_preserves_multibyte_characters_and_extra_columns(spark):
    # In UTF-8, the trailing characters share their first byte and the leading ones their last two.
    passage = generate_text(1, 30)
    docs = [(1, f"€{passage}é"), (2, f"ガ{passage}è"), (3, f"€{passage}é"), (4, None)]
    deduplicated_df = remove_repeats(with_extra_columns(create_corpus_df(spark, docs)))
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [docs[0], (2, "ガè"), (3, ""), (4, None)],
    )
    assert_extra_columns_preserved(deduplicated_df)


def test_null_ids_sort_last_and_duplicate_rows_count_as_one_document(spark):
    text = generate_text(1, 40)[:150]
    other_text = generate_text(2, 40)[:150]
    docs = [
        (None, text),
        (5, text),
        (5, text),
        (7, other_text + "a"),
        (7, other_text + "b"),
    ]
    result_df = find_repeats(
        with_extra_columns(create_corpus_df(spark, docs), "repeated_spans")
    )
    assert_rows(
        result_df.select("doc_id", "repeated_spans.stop"),
        [(None, [150]), (5, []), (5, []), (7, []), (7, [150])],
    )


def test_handles_empty_table_and_rejects_invalid_min_length(spark):
    assert remove_repeats(create_corpus_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="min_length"):
        find_repeats(create_corpus_df(spark, []), 0)
