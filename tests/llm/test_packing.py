"""Tests for tokenization and sequence packing against the reference tokenizer and naive best fit."""

from __future__ import annotations

import json
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shopmill.llm import tokens
from shopmill.llm.arrays import TextBatch
from shopmill.llm.packing import (
    TOKEN_DTYPE,
    OpenWindows,
    pack_documents,
    assemble_sequences,
)
from shopmill.llm.queries import TOKENIZER_FILE
from shopmill.llm.tokens import TextEncoder, Vocabulary
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    generate_text,
    with_extra_columns,
)
from tests.support import assert_rows

TEXT_FRAGMENTS = [
    *"aB1 \n\t.,!?;:'<|é́Σ…  　\x85\x1c日🙂",
    "'s",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir) -> Vocabulary:
    return Vocabulary.read(TOKENIZER_FILE, str(tokenizer_dir))


def encode_without_special_tokens(tokenizer: Tokenizer, texts) -> list[list[int]]:
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("file", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(tokenizer_dir, file, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 5_000)
    tokenizer_json = (tokenizer_dir / file).read_text(encoding="utf-8")
    encoder = TextEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert encoder.cuts_words

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(),
            min_size=1,
        )
    )
    @example(["ends in a gap\n\n", "Next", ".", ""])
    def assert_matches_tokenizer(texts):
        expected = encode_without_special_tokens(tokenizer, texts)
        batch = TextBatch.of(pa.array(texts))
        assert encoder.encode(batch).to_pylist() == expected
        assert encoder.count(batch).tolist() == list(map(len, expected))

    assert_matches_tokenizer()


def test_disables_word_splitting_when_tokenizer_adds_prefix_space(tokenizer_dir):
    config = json.loads(
        (tokenizer_dir / "byte_bpe_50k.json").read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    encoder = TextEncoder(json.dumps(config))
    tokenizer = Tokenizer.from_str(json.dumps(config))
    texts = [*EDGE_CASE_TEXTS, "One, two.\nThree"]
    assert not encoder.cuts_words
    assert encoder.encode(
        TextBatch.of(pa.array(texts))
    ).to_pylist() == encode_without_special_tokens(tokenizer, texts)


@settings(max_examples=200, deadline=None, database=None)
@given(st.integers(1, 40), st.lists(st.integers(0, 999)))
def test_placement_selects_best_fit_window(capacity, numbers):
    windows = OpenWindows(capacity)
    used = defaultdict(int)
    for length in (1 + number % capacity for number in numbers):
        best_fit_offset = max(
            (count for count in used.values() if count + length <= capacity), default=0
        )
        window, offset = windows.place(length)
        assert offset == used[window] == best_fit_offset
        used[window] += length


def test_documents_round_trip_through_padded_sequences(spark, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, seed % 70) for seed in range(150)),
        generate_text(0, 40_000),
    ]
    chunks_df = pack_documents(
        create_corpus_df(spark, enumerate(texts)),
        vocabulary,
        2,
        window=100,
        shard_docs=50,
    )
    sequences_by_id = {
        row.sequence_id: row for row in assemble_sequences(chunks_df, 7, 100).collect()
    }

    tokens_by_doc = defaultdict(list)
    for chunk in sorted(chunks_df.collect(), key=lambda chunk: chunk.start):
        ids = np.frombuffer(sequences_by_id[chunk.sequence_id].ids, TOKEN_DTYPE)
        assert chunk.length == min(100, chunk.doc_tokens - chunk.start)
        tokens_by_doc[chunk.doc_id] += ids[
            chunk.offset : chunk.offset + chunk.length
        ].tolist()
    expected = encode_without_special_tokens(
        Tokenizer.from_str(vocabulary.definition), texts
    )
    assert tokens_by_doc == {doc_id: [*ids, 2] for doc_id, ids in enumerate(expected)}
    for row in sequences_by_id.values():
        token_count = sum(row.lengths)
        padding = [] if token_count.bit_count() == 1 else [7] * (100 - token_count)
        assert (
            token_count <= 100
            and np.frombuffer(row.ids, TOKEN_DTYPE)[token_count:].tolist() == padding
        )


def test_tie_breaking_does_not_depend_on_partitioning(spark, vocabulary):
    docs = [(doc_id, generate_text(doc_id % 5, 10)) for doc_id in range(200)]
    expected = pack_documents(
        create_corpus_df(spark, docs), vocabulary, 2, 128, shard_docs=60
    ).collect()
    reordered_df = create_corpus_df(spark, docs[::-1]).repartition(5)
    assert_rows(
        pack_documents(reordered_df, vocabulary, 2, 128, shard_docs=60), expected
    )


def test_handles_empty_input_duplicate_rows_null_ids_and_column_name_collisions(
    spark, vocabulary
):
    assert pack_documents(create_corpus_df(spark, []), vocabulary, 2).isEmpty()
    rows = [(1, "one"), (1, "one"), (None, None)]
    docs_df = with_extra_columns(create_corpus_df(spark, rows), "ids", "length")
    chunks_df = pack_documents(docs_df, vocabulary, 2).select(
        "doc_id", "start", "length", "offset"
    )
    assert_rows(chunks_df, [(1, 0, 2, 0), (1, 0, 2, 2), (None, 0, 1, 4)])
