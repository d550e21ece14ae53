"""Tests for text statistics and threshold-based quality rules. All texts are synthetic."""

from __future__ import annotations

from random import Random

from shopmill.llm.quality_rules import Rule, apply_rules
from shopmill.llm.queries import read_table
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    assert_jvm_only_plan,
    create_corpus_df,
    generate_text,
    with_extra_columns,
)
from tests.support import assert_rows, get_executed_plan

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_statistics_match_brute_force(spark):
    rng = Random(2)
    fragments = ["a ", "a ", "b ", "\n", " ", "\t", "\r\n", "#<", "é🙂", "\x0b", " "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(200)]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        *("x " * count for count in (7, 8, 9)),
        generate_text(1, 60_000) * 2,
        "y" * 10**6,
    ]
    expected = [
        (doc_id, *brute_force.text_statistics(text))
        for doc_id, text in enumerate(texts)
    ]
    result_df = apply_rules(create_corpus_df(spark, enumerate(texts)))
    assert_rows(result_df.select("doc_id", *STATISTICS), expected)


def test_each_rule_flags_only_its_own_violation(spark):
    lines = [
        f"The {generate_text(seed, 5)} of {generate_text(seed + 99, 5)}."
        for seed in range(10)
    ]
    clean_text = "\n".join(lines)
    cases = {
        clean_text: [],
        None: ["too_short"],
        lines[0]: ["too_short"],
        clean_text.replace("a", "a" * 30): ["word_length"],
        clean_text.replace("a", "#"): ["symbols"],
        clean_text.replace(".", "!" * 7): ["exclamations"],
        generate_text(1, 200, "ka mi ru ta shi"): ["few_stop_words"],
        clean_text.replace("\n", "\nMenu\nMenu\n"): ["repeated_lines"],
        "\n".join(f"- {line}" for line in lines): ["bullet_list"],
        " ".join(lines + lines[:3]): ["repeated_phrases"],
    }
    result_df = apply_rules(create_corpus_df(spark, enumerate(cases))).select(
        "text", "failed_rules", "kept"
    )
    assert_rows(
        result_df,
        [
            (text, failed_rules, not failed_rules)
            for text, failed_rules in cases.items()
        ],
    )


def test_ratio_thresholds_are_inclusive(spark):
    rule = Rule("band", "n_symbols", per="n_words", low=0.07, high=0.29)
    docs_df = create_corpus_df(
        spark, [(n, "# " * n + "a " * (100 - n)) for n in (6, 7, 29, 30)]
    )
    passed_df = apply_rules(docs_df, [rule]).where("kept").select("doc_id")
    assert_rows(passed_df, [(7,), (29,)])
    assert apply_rules(docs_df, []).where("kept").count() == 4


def test_quality_filter_splits_text_once_without_shuffle(spark, corpus_dir):
    passed_df = apply_rules(read_table(spark, corpus_dir, "documents")).where("kept")
    assert_jvm_only_plan(passed_df)
    plan = get_executed_plan(passed_df)
    assert plan.count("split(") == 1 and "Exchange" not in plan


def test_handles_empty_tables_duplicates_null_ids_and_column_name_collisions(spark):
    assert apply_rules(create_corpus_df(spark, [])).isEmpty()
    docs_df = with_extra_columns(
        create_corpus_df(spark, [(None, "a b")] * 2), "KEPT", "n_words"
    )
    assert_extra_columns_preserved(apply_rules(docs_df))
    assert_rows(
        apply_rules(docs_df).select("doc_id", "n_words", "kept"), [(None, 2, False)] * 2
    )
