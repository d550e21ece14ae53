"""Tests for decontamination against a brute-force n-gram scan, on synthetic items and documents."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from shopmill.llm.arrays import TextBatch
from shopmill.llm.decontamination import (
    WindowSet,
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from shopmill.llm.repeats import remove_repeats
from shopmill.llm.words import WordSpans
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    create_corpus_df,
    generate_text,
    with_extra_columns,
)
from tests.support import assert_rows, create_df

ITEM_SCHEMA = "item_id long, text string"


def assert_finds_all_hits(spark, docs, items, ngram_size, **options):
    result_df = find_contamination(
        create_corpus_df(spark, docs),
        create_df(spark, items, ITEM_SCHEMA),
        ngram_size,
        **options,
    )
    expected = [
        (*row, row[2] > 0) for row in brute_force.contamination(docs, items, ngram_size)
    ]
    assert sorted(result_df.drop("text").collect()) == expected


@pytest.mark.parametrize("broadcast_bytes", [700, 2**23])
def test_finds_overlapping_ngrams_of_all_lengths_in_one_or_multiple_scans(
    spark, broadcast_bytes
):
    rng = Random(5)

    def generate_fuzz_text(min_words, max_words):
        words = rng.choices(
            ["a", "B", "c1", "é", "É"], k=rng.randint(min_words, max_words)
        )
        return "".join(word + rng.choice([" ", ", ", "_", "\n"]) for word in words)

    items = [(item_id % 25, generate_fuzz_text(3, 8)) for item_id in range(30)]
    docs = [(doc_id, generate_fuzz_text(0, 60)) for doc_id in range(300)]
    assert_finds_all_hits(spark, docs, items, 4, broadcast_bytes=broadcast_bytes)


def test_handles_edge_case_inputs_and_contamination_at_end_of_long_text(spark):
    leaked_text = generate_text(1, 15)
    words = leaked_text.split()
    items = [
        (1, leaked_text),
        (1, leaked_text),
        (2, leaked_text),
        (None, "one"),
        (3, None),
        (4, "?!"),
        (5, "ß 日本語"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(words[:9]),
        " ".join(words[9:]),
        "-".join(words[2:12]).upper(),
    ]
    texts += [
        f"{generate_text(2, 120_000)} {leaked_text}",
        "w" * 10**6,
        "SS 日本語",
        "ß;日本語",
    ]
    assert_finds_all_hits(spark, list(enumerate(texts)), items, 10)


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(
        WordSpans, "hashes", lambda words: np.ones(len(words), np.uint64)
    )
    windows = WindowSet.of(
        pa.array([7, 8]), TextBatch.of(pa.array(["a b c", "b a"])), 2
    )
    _, hits, item_ids = windows.scan(TextBatch.of(pa.array(["x y z", "c b a", "b c"])))
    assert item_ids.to_pylist() == [[], [8], [7]]
    assert [[hit["start"] for hit in doc_hits] for doc_hits in hits.to_pylist()] == [
        [],
        [2],
        [0],
    ]


def test_removes_contaminated_spans_or_whole_documents(spark):
    rows = [(1, "Née: What is it? Fin."), *[(None, "clean")] * 2, (3, None)]
    docs_df = with_extra_columns(create_corpus_df(spark, rows))
    items_df = create_df(spark, [(1, "what is it")], ITEM_SCHEMA)
    cleaned_df = remove_contaminated_spans(docs_df, items_df)
    filtered_df = drop_contaminated(docs_df, items_df)
    assert_rows(cleaned_df.select("doc_id", "text"), [(1, "Née: ? Fin."), *rows[1:]])
    assert_rows(filtered_df.select("doc_id", "text"), rows[1:])
    assert cleaned_df.columns == filtered_df.columns == docs_df.columns
    assert_extra_columns_preserved(cleaned_df)


def test_decontamination_can_be_chained_after_remove_repeats(spark):
    passage = generate_text(1, 40)
    items_df = create_df(spark, [(1, "leak")], ITEM_SCHEMA)
    docs_df = remove_repeats(
        create_corpus_df(spark, [(1, f"{passage} leak"), (2, f"{passage} leak!")])
    )
    assert_rows(drop_contaminated(docs_df, items_df), [(2, "!")])
    assert_rows(
        find_contamination(docs_df, items_df).select("doc_id", "n_hit"),
        [(1, 1), (2, 0)],
    )


def test_handles_empty_input_and_column_name_collisions(spark):
    assert_finds_all_hits(spark, [], [(1, "a")], 10)
    assert_finds_all_hits(spark, [(1, "a b")], [], 10)
    docs_df = with_extra_columns(
        create_corpus_df(spark, [(1, "a b")]), "n_hit", "item_id"
    )
    result_df = find_contamination(
        docs_df, create_df(spark, [("q", "b")], "item_id string, text string")
    )
    assert_extra_columns_preserved(result_df)
    assert_rows(result_df.select("n_hit", "item_ids"), [(1, ["q"])])
