"""Tests for language identification with hyperdimensional vectors, on synthetic languages."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shopmill.llm.arrays import TextBatch
from shopmill.llm.language import Encoder, LanguageModel
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    create_corpus_df,
    generate_text,
    with_extra_columns,
)
from tests.support import assert_rows, create_df

SYLLABLES = {
    "north": "sk ör fj ull gr ing st ad",
    "south": "la mi co ra ta ne bo si",
    "east": "да ни ко ст во ли ме жу",
}
EXAMPLE = "text string, lang string"
EXAMPLES = [
    (generate_text(seed, 60, syllables), lang)
    for lang, syllables in SYLLABLES.items()
    for seed in range(20)
]


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    invalid_examples = [(None, "none"), ("123", "digits"), (generate_text(1, 50), None)]
    return LanguageModel.fit(create_df(spark, EXAMPLES + invalid_examples, EXAMPLE))


@pytest.mark.parametrize("ngram", [1, 2, 3])
def test_text_vector_is_sum_of_products_of_rotated_letter_vectors(ngram):
    encoder = Encoder(dimensions=100, ngram=ngram)
    large_alphabet = "".join(map(chr, range(0x4E00, 0x4E00 + 1_500)))
    texts = [*EDGE_CASE_TEXTS, "a", "Aaa, aAA!", generate_text(1, 300), large_alphabet]
    expected = np.zeros((len(texts), 100))
    for vector, text in zip(expected, texts):
        letters = "".join(
            char.lower()[0] if char.isalpha() else " " for char in text or ""
        )
        letters = re.sub(" +", " ", f" {letters} ")
        counts = Counter(
            letters[i : i + ngram] for i in range(len(letters) - ngram + 1)
        )
        for gram, count in counts.items():
            letter_vectors = encoder.letter_vectors(
                np.array([ord(char) for char in reversed(gram)])
            )
            ngram_vector = np.prod(
                [np.roll(row, shift) for shift, row in enumerate(letter_vectors)],
                axis=0,
            )
            vector += round(count**0.5) * ngram_vector * (gram != " ")
    actual = encoder.bundle(
        TextBatch.of(pa.array(texts)), np.arange(len(texts)), len(texts)
    )
    assert (actual == expected).all()


def test_predicts_language_of_unseen_texts(spark, model):
    unseen = [
        (generate_text(seed, 8, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(50, 99)
    ]
    assert model.languages == ("east", "north", "south")
    assert_rows(
        model.predict(create_df(spark, unseen, EXAMPLE)).select("text", "lang_pred"),
        unseen,
    )


def test_prediction_uses_full_text_without_truncation(spark, model):
    text = generate_text(1, 3_000, SYLLABLES["north"]) + generate_text(
        2, 150_000, SYLLABLES["south"]
    )
    assert (
        model.predict(create_corpus_df(spark, [(1, text)])).first().lang_pred == "south"
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = model.predict(
        create_corpus_df(spark, enumerate([*EDGE_CASE_TEXTS, "x"]))
    ).collect()
    assert [row.doc_id for row in rows if row.lang_pred == "und"] == [0, 1, 2, 3]
    assert all(0 <= row.score <= (row.lang_pred != "und") for row in rows)


def test_filters_out_texts_in_unknown_languages(spark, model):
    texts = [
        generate_text(1, 9, SYLLABLES["east"]),
        generate_text(1, 99, "αβ γε δι ζο"),
        None,
        "12 34",
    ]
    assert_rows(
        model.keep_recognised(create_corpus_df(spark, enumerate(texts))),
        [(0, texts[0])],
    )


def test_prototypes_do_not_depend_on_partitioning(spark, model):
    retrained_model = LanguageModel.fit(
        create_df(spark, EXAMPLES[::-1], EXAMPLE).repartition(3)
    )
    assert (retrained_model.prototypes == model.prototypes).all()


def test_breaks_ties_by_language_order(spark):
    tied_df = create_df(spark, [("same text", "b"), ("same text", "a")] * 2, EXAMPLE)
    predictions_df = LanguageModel.fit(tied_df).predict(tied_df)
    assert_rows(predictions_df.select("lang_pred", "score"), [("a", 1.0)] * 4)


def test_handles_empty_input_and_column_name_collisions(spark, model):
    docs_df = with_extra_columns(
        create_corpus_df(spark, [(None, "lamico rata")]), "Score", "lang_pred"
    )
    assert model.predict(create_corpus_df(spark, [])).isEmpty()
    assert_extra_columns_preserved(model.predict(docs_df))
    untrained_model = LanguageModel.fit(create_df(spark, [], EXAMPLE))
    assert_rows(
        untrained_model.predict(docs_df).select("lang_pred", "score"), [("und", 0.0)]
    )
