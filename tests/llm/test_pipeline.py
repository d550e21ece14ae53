"""Tests for the corpus pipeline, using a synthetic corpus with one test case per stage."""

from __future__ import annotations

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shopmill.llm.packing import TOKEN_DTYPE
from shopmill.llm.queries import TOKENIZER_FILE, read_table
from shopmill.session import materialize
from tests.llm.corpora import generate_text, with_extra_columns
from tests.support import assert_rows, create_df

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = generate_text(100, 60)
LEAK = generate_text(101, 12)
TEXTS = {
    1: generate_text(1, 200),
    2: None,
    3: "404 -- 500",
    4: f"{generate_text(1, 200)} and more",
    5: f"{PASSAGE}. {generate_text(5, 200)}",
    6: f"{generate_text(6, 200)}:{PASSAGE}",
    7: f"{generate_text(7, 200)} {LEAK.upper()}",
    8: generate_text(8, 30_000),
    None: generate_text(9, 200),
}


def write_tables(spark, data_dir, texts) -> str:
    rows = [
        (doc_id, text, None if doc_id == 6 else "xx", None, None)
        for doc_id, text in texts
    ]
    docs_df = with_extra_columns(
        create_df(spark, rows, DOC_SCHEMA), "score", "kept", "contaminated"
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = create_df(spark, [(1, LEAK)], "item_id long, text string")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> str:
    return write_tables(
        spark, tmp_path_factory.mktemp("planted"), [*TEXTS.items(), (1, TEXTS[1])]
    )


def test_each_stage_removes_only_targeted_content(spark, planted):
    docs_df = read_table(spark, planted, "documents")
    expected_dtypes = docs_df.dtypes
    expected_texts = dict(TEXTS)
    expected_ids = {
        "language_id": [1, 1, 4, 5, 6, 7, 8, None],
        "near_dedup": [1, 5, 6, 7, 8, None],
        "suffix_array_dedup": [1, 5, 6, 7, 8, None],
        "decontamination": [1, 5, 6, 8, None],
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, planted))
        if name == "suffix_array_dedup":
            expected_texts[6] = TEXTS[6].removesuffix(PASSAGE)
        assert docs_df.dtypes == expected_dtypes
        assert_rows(
            docs_df.select("doc_id", "text"),
            [(doc_id, expected_texts[doc_id]) for doc_id in expected_ids[name]],
        )
    assert all(row.n_chars == len(row.text) for row in docs_df.collect())


def test_run_packs_exactly_the_retained_text(spark, planted, tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / TOKENIZER_FILE))
    tokens_by_doc = {}
    for chunk in sorted(
        corpus_pipeline.run(spark, planted).collect(), key=lambda row: row.start
    ):
        tokens_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, TOKEN_DTYPE).tolist()
        )
    retained_texts = {
        doc_id: TEXTS[doc_id].removesuffix(PASSAGE) for doc_id in (1, 5, 6, 8, None)
    }
    assert tokens_by_doc == {
        doc_id: [*tokenizer.encode(text).ids, 2]
        for doc_id, text in retained_texts.items()
    }


def test_empty_corpus_produces_empty_output(spark, tmp_path, tokenizer_dir):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).isEmpty()
