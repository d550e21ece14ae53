"""Tests for token totals across inserts, deletes, updates, replays and failures. All texts are synthetic."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopmill.llm.token_totals import (
    TokenTotalsStore,
    count_tokens,
    build_delete_deltas,
    build_update_deltas,
)
from shopmill.llm.tokens import Vocabulary
from shopmill.sources.files import Journal
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, with_extra_columns
from tests.support import assert_rows, create_df

DOC_SCHEMA = "doc_id long, source string, lang string, text string"
CHANGE_SCHEMA = "source string, lang string, tokenizer string, n_docs long, n_bytes long, n_tokens long"
SINGLE_DOC_CHANGE = ("web", "en", "v1", 1, 10, 3)


@pytest.fixture(scope="module")
def vocabularies(tokenizer_dir) -> list[Vocabulary]:
    return [Vocabulary.read(str(path)) for path in sorted(tokenizer_dir.glob("*.json"))]


@pytest.fixture
def ledger(spark, tmp_path) -> TokenTotalsStore:
    return TokenTotalsStore(spark, str(tmp_path / "ledger"))


def compute_expected_totals(docs, vocabularies) -> list[tuple]:
    totals = defaultdict(lambda: np.zeros(3, int))
    for vocabulary in vocabularies:
        tokenizer = Tokenizer.from_str(vocabulary.definition)
        for _, source, lang, text in docs:
            token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids
            totals[source, lang, vocabulary.version] += (
                1,
                len((text or "").encode()),
                len(token_ids),
            )
    return [(*keys, *sums.tolist()) for keys, sums in totals.items()]


def test_incremental_totals_match_full_recompute_after_each_batch(
    spark, ledger, vocabularies
):
    def count_doc_tokens(docs):
        docs_df = with_extra_columns(
            create_df(spark, docs, DOC_SCHEMA), "n_tokens", "tokenizer"
        )
        return count_tokens(docs_df, vocabularies)

    unchanged = [(None, None, None, text) for text in EDGE_CASE_TEXTS * 2]
    unchanged += [(0, "web", "en", generate_text(0, 60_000))]
    original = [(n, "web", "und", generate_text(n, n)) for n in range(1, 20)]
    updated = [
        (n, "web", ["en", "de"][n % 2], generate_text(n, 2 * n)) for n in range(1, 20)
    ]
    spam = [(99, "spam", "en", "buy now")]

    assert ledger.totals().isEmpty()
    for batch_id, deltas_df, docs in [
        ("nothing", count_doc_tokens([]), []),
        (
            "load",
            count_doc_tokens(unchanged + original + spam),
            unchanged + original + spam,
        ),
        (
            "revise",
            build_update_deltas(count_doc_tokens(original), count_doc_tokens(updated)),
            unchanged + updated + spam,
        ),
        ("take/down", build_delete_deltas(count_doc_tokens(spam)), unchanged + updated),
    ]:
        assert ledger.commit(batch_id, deltas_df)
        assert_rows(ledger.totals(), compute_expected_totals(docs, vocabularies))


def test_commit_is_idempotent_per_batch_id(spark, ledger):
    deltas_df = create_df(spark, [SINGLE_DOC_CHANGE], CHANGE_SCHEMA)
    assert [ledger.commit(batch_id, deltas_df) for batch_id in "bba"] == [
        True,
        False,
        True,
    ]
    assert not TokenTotalsStore(spark, ledger.folder).commit("b", deltas_df)
    assert_rows(ledger.totals(), [("web", "en", "v1", 2, 20, 6)])


def test_commit_can_be_retried_after_failure_at_any_step(spark, ledger, monkeypatch):
    deltas_df = create_df(spark, [SINGLE_DOC_CHANGE], CHANGE_SCHEMA)
    with pytest.raises(PySparkException):
        ledger.commit("a", deltas_df.where(F.raise_error("executor lost").isNull()))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Journal, "add", lambda *_, **__: 1 / 0)
        ledger.commit("a", deltas_df)
    assert ledger.totals().isEmpty()
    assert ledger.commit("b", deltas_df) and not ledger.is_committed("a")
    assert ledger.commit("a", deltas_df)
    assert_rows(ledger.totals(), [("web", "en", "v1", 2, 20, 6)])


def test_commit_rejects_deletes_that_exceed_totals(spark, ledger):
    ledger.commit("a", create_df(spark, [SINGLE_DOC_CHANGE], CHANGE_SCHEMA))
    with pytest.raises(ValueError, match="never added"):
        ledger.commit(
            "b",
            build_delete_deltas(
                create_df(spark, [SINGLE_DOC_CHANGE] * 2, CHANGE_SCHEMA)
            ),
        )
    assert_rows(ledger.totals(), [SINGLE_DOC_CHANGE])


def test_vocabulary_version_changes_with_definition(tmp_path):
    versions = set()
    for content in ("{}", "{ }"):
        (tmp_path / "mine.json").write_text(content)
        versions.add(Vocabulary.read("mine.json", str(tmp_path)).version)
    assert len(versions) == 2
