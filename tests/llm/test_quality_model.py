"""Tests for the compression-based quality classifier, using synthetic texts."""

from __future__ import annotations

from random import Random
from statistics import mean

import pytest

from shopmill.llm.quality_model import QualityModel
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    create_corpus_df,
    generate_text,
    with_extra_columns,
)
from tests.support import create_df

LABEL_SCHEMA = "doc_id long, quality int"


def generate_doc_text(doc_id: int, num_words: int = 80) -> str:
    """Generate clean text for odd IDs and uppercase text with exclamation marks for even IDs."""
    text = generate_text(doc_id, num_words)
    return text if doc_id % 2 else text.upper().replace(" ", "!! ")


DOCS = [(doc_id, generate_doc_text(doc_id)) for doc_id in range(400)]
LABELS = [(doc_id, doc_id % 2) for doc_id in range(300)]


def fit(spark, labels=LABELS, docs=DOCS, **options) -> QualityModel:
    return QualityModel.fit(
        create_corpus_df(spark, docs), create_df(spark, labels, LABEL_SCHEMA), **options
    )


def score_docs(spark, model, docs) -> dict[int, float]:
    return dict(
        model.score(create_corpus_df(spark, docs)).select("doc_id", "score").collect()
    )


@pytest.fixture(scope="module")
def model(spark) -> QualityModel:
    return fit(spark)


def test_classifies_held_out_texts(spark, model):
    assert all(
        abs(score - doc_id % 2) < 0.1
        for doc_id, score in score_docs(spark, model, DOCS[300:]).items()
    )


def test_scores_are_calibrated_to_noisy_labels(spark):
    rng = Random(1)
    noisy_labels = [
        (doc_id, quality ^ (rng.random() < 0.25)) for doc_id, quality in LABELS
    ]
    scores = score_docs(spark, fit(spark, noisy_labels), DOCS[300:])
    for quality, expected_mean in enumerate([0.25, 0.75]):
        assert (
            abs(
                mean(scores[doc_id] for doc_id in scores if doc_id % 2 == quality)
                - expected_mean
            )
            < 0.1
        )


def test_long_text_is_scored_beyond_its_prefix(spark, model):
    docs = [
        (n, generate_doc_text(n + 1001, 2_000) + generate_doc_text(n + 1000, 100_000))
        for n in (0, 1)
    ]
    scores = score_docs(spark, model, docs)
    assert scores[0] < 0.1 and scores[1] > 0.9


def test_scores_edge_case_texts_and_treats_null_as_empty(spark, model):
    scores = score_docs(spark, model, enumerate(EDGE_CASE_TEXTS))
    assert scores[0] == scores[1] and all(0 <= score <= 1 for score in scores.values())


def test_fit_ignores_invalid_and_duplicate_rows(spark, model):
    labels = LABELS * 2 + [
        (None, 1),
        (300, None),
        (301, 0),
        (301, 1),
        (999, 0),
        (500, 0),
        (501, 1),
    ]
    docs = DOCS[::-1] * 2 + [(None, "no id"), (500, None), (501, "")]
    assert fit(spark, labels, docs) == model


def test_sample_respects_row_and_byte_limits(spark):
    for sample_limit in ({"sample_rows": 3}, {"sample_bytes": 2_000}):
        dictionaries = fit(spark, **sample_limit).dictionaries
        assert (
            0 < len(dictionaries.good) <= 2_000 and 0 < len(dictionaries.bad) <= 2_100
        )


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(1, 1), (3, 1)], 0.75)])
def test_score_is_constant_when_a_class_is_missing(spark, labels, score):
    scores = score_docs(spark, fit(spark, labels), DOCS[:4])
    assert list(scores.values()) == pytest.approx([score] * 4)


def test_handles_empty_tables_and_column_name_collisions(spark, model):
    assert fit(spark, docs=[]).score(create_corpus_df(spark, [])).isEmpty()
    docs_df = with_extra_columns(
        create_corpus_df(spark, DOCS), "score", "quality", "so_far"
    )
    assert (
        QualityModel.fit(
            docs_df, with_extra_columns(create_df(spark, LABELS, LABEL_SCHEMA), "text")
        )
        == model
    )
    assert_extra_columns_preserved(model.score(docs_df))
