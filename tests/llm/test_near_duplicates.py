"""Tests for sketches and near-duplicate groups against all-pairs comparison, on synthetic texts."""

from __future__ import annotations

from itertools import pairwise
from random import Random

import numpy as np
import pytest

from shopmill.llm import setsketch
from shopmill.llm.arrays import mix64, lengths_to_offsets
from shopmill.llm.links import find_id_components
from shopmill.llm.near_duplicates import (
    TILE_DOCS,
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from shopmill.session import ScratchTables
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    create_corpus_df,
    generate_text,
    with_extra_columns,
)
from tests.support import assert_rows, create_df


def build_sketches(*sets: range, registers: int = 252) -> np.ndarray:
    hashes = mix64(np.concatenate(sets).astype(np.uint64))
    return setsketch.sketch(
        hashes, lengths_to_offsets([len(elements) for elements in sets]), registers
    )


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{number}" for number in range(start, stop))


def apply_random_edits(text: str, seed: int, edit_count: int) -> str:
    words, rng = text.split(), Random(seed)
    for index in rng.sample(range(len(words)), edit_count):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def assert_groups_match_brute_force(spark, texts, shingle_size, **options):
    docs = list(zip(Random(0).sample(range(-999, 9_999), len(texts)), texts))
    groups_df = find_near_duplicate_groups(
        create_corpus_df(spark, docs), SimilarityConfig(shingle_size), **options
    )
    assert_rows(groups_df, brute_force.near_duplicate_groups(docs, shingle_size))


def test_merged_sketches_equal_the_sketch_of_the_union():
    *partial_sketches, union_sketch = build_sketches(
        range(1), range(1, 40), range(30, 5_000), range(5_000)
    )
    assert (setsketch.merge(np.array(partial_sketches)) == union_sketch).all()
    assert (build_sketches(range(1, 40))[0] == partial_sketches[1]).all()


@pytest.mark.parametrize(
    "common, left, right", [(8, 1, 1), (800, 0, 200), (300, 200, 500), (0, 9, 9)]
)
def test_register_match_rate_and_estimates_approximate_jaccard_similarity(
    common, left, right
):
    true_jaccard = common / (common + left + right)
    sizes = (common + left, common + right)
    match_rates, estimates = [], []
    for start in range(0, 200 * 2_000, 2_000):
        right_start = start + left
        left_sketch, right_sketch = build_sketches(
            range(start, start + sizes[0]), range(right_start, right_start + sizes[1])
        )
        match_rates.append((left_sketch == right_sketch).mean())
        estimates += [
            *setsketch.estimate_jaccard(
                left_sketch, sizes[0], right_sketch[None], np.array(sizes[1:])
            )
        ]
    assert np.mean(match_rates) == pytest.approx(true_jaccard, abs=0.01)
    assert np.mean(estimates) == pytest.approx(true_jaccard, abs=0.01)
    assert np.std(estimates) <= np.std(match_rates) + 0.005


@pytest.mark.parametrize("size", [1, 2, 5])
def test_handles_threshold_boundary_pairs_and_edge_case_texts(spark, size):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "one one",
        "one one one",
        "a  b\tc",
        "A B C",
        "É",
        "é",
    ]
    for start in range(0, 40_000, 1_000):
        below_threshold = start % 2_000 > 0
        texts += [
            make_numbered_words(start, start + count + size - 1)
            for count in (100, 80 - below_threshold)
        ]
    long_text = generate_text(1, 100_000)
    assert_groups_match_brute_force(
        spark,
        [*texts, long_text, apply_random_edits(long_text, 1, 500), long_text[:200_000]],
        size,
    )


def test_transitive_near_duplicates_form_one_group(spark):
    assert_groups_match_brute_force(
        spark,
        [make_numbered_words(start, start + 100) for start in range(0, 1_500, 10)],
        2,
    )


@pytest.mark.parametrize("tile_docs", [4, TILE_DOCS])
def test_finds_all_near_duplicates_in_skewed_buckets(shuffling_spark, tile_docs):
    frequent_text = generate_text(1, 100)
    base_text = generate_text(2, 100)
    boilerplate = generate_text(3, 80)
    texts = [frequent_text] * 50 + [
        apply_random_edits(frequent_text, seed, seed % 4) for seed in range(150)
    ]
    texts += [apply_random_edits(base_text, seed, 2 + seed % 7) for seed in range(60)]
    boilerplate_texts = [
        f"{boilerplate} {generate_text(seed, 20)}" for seed in range(10, 110)
    ]
    texts += boilerplate_texts + [
        apply_random_edits(text, 1, 4) for text in boilerplate_texts[::10]
    ]
    assert_groups_match_brute_force(shuffling_spark, texts, 2, tile_docs=tile_docs)


def test_treats_rows_with_same_id_as_one_document_and_leaves_null_ids_ungrouped(spark):
    text_a = generate_text(1, 24)
    text_b = generate_text(2, 24)
    rows = [
        (1, text_a),
        (1, text_a),
        (5, text_a),
        (5, text_b),
        (9, f"{text_b} more"),
        (None, text_a),
        (3, None),
    ]
    docs_df = with_extra_columns(create_corpus_df(spark, rows), "kept", "n_shingles")
    assert_rows(
        find_near_duplicate_groups(docs_df).drop("n_shingles"),
        [
            *[(1, 1, True), (5, 1, False)] * 2,
            (9, 1, False),
            (None, None, True),
            (3, 3, True),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [(1, text_a), (None, text_a), (3, None)],
    )
    assert deduplicated_df.columns == docs_df.columns
    assert_extra_columns_preserved(deduplicated_df)


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert find_near_duplicate_groups(create_corpus_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0)


@pytest.mark.parametrize("links_per_task", [40, 1_000])
def test_connected_components_do_not_depend_on_links_per_task(spark, links_per_task):
    edges = [
        *pairwise(Random(1).sample(range(200), 200)),
        *[(500, n) for n in range(300, 400)],
    ]
    with ScratchTables(spark) as scratch:
        components_df = find_id_components(
            scratch, create_df(spark, edges, "a long, b long"), links_per_task
        )
    expected = [(n, 0) for n in range(1, 200)] + [
        (n, 300) for n in [*range(301, 400), 500]
    ]
    assert_rows(components_df, expected)
