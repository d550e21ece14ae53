"""Tests for each query on a stored corpus, checked against brute-force results or held-out rows."""

from __future__ import annotations

import zlib
from collections import defaultdict
from statistics import mean

import numpy as np
import pytest
from tokenizers import Tokenizer

from shopmill.llm import queries
from tests.llm import brute_force
from tests.llm.corpora import assert_jvm_only_plan, sha256, read_stored_rows
from tests.support import assert_rows, get_executed_plan


@pytest.fixture(scope="module")
def docs(corpus_dir) -> list[tuple]:
    return read_stored_rows(corpus_dir, "documents", "doc_id", "text")


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_url_verdicts(spark, corpus_dir):
    verdicts_df = queries.url_verdicts(spark, corpus_dir)
    expected = [
        (page_id, *brute_force.evaluate_url_rules(url, queries.URL_RULES, "allow"))
        for page_id, url in read_stored_rows(corpus_dir, "pages", "page_id", "url")
    ]
    assert_rows(verdicts_df, expected)
    assert len({row[3] for row in expected}) == len(queries.URL_RULES) + 1
    assert_jvm_only_plan(verdicts_df)
    assert not any(
        keyword in get_executed_plan(verdicts_df)
        for keyword in ("Join", "Exchange", "html")
    )


def test_quality_rule_verdicts(spark, corpus_dir, docs):
    rows = queries.quality_rule_verdicts(spark, corpus_dir).collect()
    verdicts = {row.doc_id: row for row in rows}
    assert len(verdicts) == len(docs)
    for doc_id, text in docs:
        row, expected = verdicts[doc_id], brute_force.text_statistics(text)
        assert row[1:6] == expected
        assert row.base_failed == (
            expected[0] < 20 or 100 * expected[4] > 30 * expected[0]
        )
        assert row.kept == (row.failed_rules == "") and not (
            row.kept and row.base_failed
        )
    labels = read_stored_rows(corpus_dir, "labels", "doc_id", "quality")
    high_quality_rows = [verdicts[doc_id] for doc_id, quality in labels if quality == 1]
    assert mean(row.kept for row in high_quality_rows if not row.base_failed) > 0.99
    assert (
        mean(verdicts[doc_id].kept for doc_id, quality in labels if quality == 0) < 0.05
    )


def test_packed_pieces(spark, corpus_dir, tokenizer_dir, docs):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / queries.TOKENIZER_FILE))
    expected = []
    for doc_id, text in docs:
        token_ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4"
        )
        for start in range(0, len(token_ids), 4096):
            chunk = token_ids[start : start + 4096]
            expected.append(
                (doc_id, start, len(chunk), zlib.crc32(chunk), len(token_ids))
            )
    chunks = queries.packed_pieces(spark, corpus_dir).collect()
    assert_rows([chunk[:5] for chunk in chunks], expected)

    seq_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == seq_lengths[chunk.sequence_id]
        seq_lengths[chunk.sequence_id] += chunk.length
    assert (
        max(seq_lengths.values()) <= 4096
        and len(seq_lengths) <= 1.002 * sum(seq_lengths.values()) / 4096 + 1
    )


def test_predicted_languages(spark, corpus_dir, docs):
    labels = dict(read_stored_rows(corpus_dir, "documents", "doc_id", "lang"))
    rows = queries.predicted_languages(spark, corpus_dir).collect()
    assert_rows(
        [row[:2] for row in rows], [(doc_id, is_held_out(doc_id)) for doc_id in labels]
    )
    assert all(0 <= row.score <= 1 for row in rows)
    texts = dict(docs)
    eval_rows = [
        row for row in rows if row.held_out and labels[row.doc_id] and texts[row.doc_id]
    ]
    assert mean(row.lang_pred == labels[row.doc_id] for row in eval_rows) > 0.98


def test_repeated_passages(spark, corpus_dir, docs):
    spans = brute_force.repeated_spans(docs, 100)
    expected = []
    for doc_id, text in docs:
        num_bytes = len((text or "").encode())
        remaining = brute_force.remove_spans(text, spans[doc_id])
        expected.append(
            (
                doc_id,
                num_bytes,
                num_bytes - len(remaining),
                len(spans[doc_id]),
                sha256(remaining),
            )
        )
    assert_rows(queries.repeated_passages(spark, corpus_dir), expected)


def test_quality_scores(spark, corpus_dir, docs):
    labels = dict(read_stored_rows(corpus_dir, "labels", "doc_id", "quality"))
    rows = queries.quality_scores(spark, corpus_dir).collect()
    assert_rows(
        [row[:2] for row in rows], [(doc_id, is_held_out(doc_id)) for doc_id, _ in docs]
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    eval_rows = [
        row for row in rows if row.held_out and labels.get(row.doc_id) is not None
    ]
    for label in (0, 1):
        assert (
            mean(
                row.predicted == label
                for row in eval_rows
                if labels[row.doc_id] == label
            )
            > 0.85
        )
    assert mean((row.score - labels[row.doc_id]) ** 2 for row in eval_rows) < 0.04


def test_benchmark_overlap(spark, corpus_dir, docs):
    benchmark_items = read_stored_rows(corpus_dir, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            num_words,
            num_hits,
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids)))),
            num_hits > 0,
        )
        for doc_id, num_words, num_hits, _, item_ids in brute_force.contamination(
            docs, benchmark_items, 10
        )
    ]
    overlap_df = queries.benchmark_overlap(spark, corpus_dir)
    assert_rows(overlap_df, expected)
    assert any(row[-1] for row in expected)
    plan = get_executed_plan(overlap_df.where("contaminated"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_near_duplicate_components(spark, corpus_dir, docs):
    expected = brute_force.near_duplicate_groups(docs, 2)
    assert_rows(queries.near_duplicate_components(spark, corpus_dir), expected)
