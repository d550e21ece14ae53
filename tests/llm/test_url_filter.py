"""Tests for URL rules and the Bloom filter cascade. All URLs are synthetic."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F

from shopmill.llm.bloom_cascade import BloomCascade
from shopmill.llm.queries import URL_RULES
from shopmill.llm.url_filter import apply_url_rules
from tests.llm import brute_force
from tests.llm.corpora import assert_extra_columns_preserved, with_extra_columns
from tests.support import assert_rows, create_df

RULE_SCHEMA = "action string, host string, path string"


def judged(spark, urls, rules=URL_RULES, default_action="allow"):
    pages_df = create_df(spark, [(url,) for url in urls], "url string")
    return apply_url_rules(
        pages_df, create_df(spark, rules, RULE_SCHEMA), default_action
    )


def test_cascade_is_exact_on_known_keys_and_compact(spark):
    all_keys_df = spark.range(200_000).selectExpr("id", "concat('key ', id) AS key")
    cascade = BloomCascade.of(all_keys_df.where("id % 50 = 0"), all_keys_df)
    misclassified_df = all_keys_df.where(
        cascade.contains(F.col("key")) != F.expr("id % 50 = 0")
    )
    assert misclassified_df.isEmpty() and len(cascade.levels) >= 3
    assert sum(8 * len(level.words) for level in cascade.levels) < 3 * 4_000


def test_edge_case_urls_get_expected_verdicts(spark):
    long_path = "/es/" + "x" * 300_000
    expected = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("http://example.org", "example.org", "", None, "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        (
            "://A.EXAMPLE.org/en/12#x?y",
            "a.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://É.com/de/\n?u=http://a.org/", "É.com", "/de/\n", "com/de/", "block"),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
        *[("http://com/de/", "com", "/de/", "com/de/", "block")] * 2,
        ("http://.com/fr/", ".com", "/fr/", "com/fr/", "allow"),
        (
            f"http://example.org{long_path}",
            "example.org",
            long_path,
            "example.org/es/",
            "block",
        ),
    ]
    assert_rows(judged(spark, [row[0] for row in expected]), expected)


def test_overlapping_and_conflicting_rules_match_brute_force(spark):
    rng = Random(1)

    def generate_host_and_path():
        labels, segments = (
            rng.choices("abcdef", k=rng.randint(min_count, 3)) for min_count in (1, 0)
        )
        return ".".join(labels), "".join(f"/{segment}" for segment in segments)

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(60)
    ]
    rules += [("allow", "a.b", "/c"), ("block", "a.b", "/c"), ("allow", "b", "/c/d")]
    urls = ["x://" + "".join(generate_host_and_path()) for _ in range(4_000)] + [
        "x://a.b/c/d",
        "x://z/",
    ]
    expected = [
        (url, *brute_force.evaluate_url_rules(url, rules, "block")) for url in urls
    ]
    assert_rows(judged(spark, urls, rules, "block"), expected)


def test_rule_without_path_matches_entire_host_and_rule_without_host_never_matches(
    spark,
):
    rules = [("block", "A.net", None), ("block", None, "/"), ("block", "", "")]
    result_df = judged(spark, ["x://a.net", "x://b.net/", None], rules).select(
        "rule", "verdict"
    )
    assert_rows(result_df, [("a.net", "block"), (None, "allow"), (None, "allow")])


def test_handles_empty_inputs_and_rejects_unknown_actions(spark):
    assert judged(spark, []).isEmpty()
    assert_rows(
        judged(spark, ["x://a/"], [], "block"), [("x://a/", "a", "/", None, "block")]
    )
    with pytest.raises(ValueError, match="2 rules"):
        judged(spark, [], [("deny", "a", ""), (None, "b", "")])


def test_preserves_extra_columns_and_overwrites_colliding_columns(spark):
    pages_df = with_extra_columns(
        create_df(spark, [("x://a.com/de/",)], "url string"), "Host", "verdict"
    )
    result_df = apply_url_rules(pages_df, create_df(spark, URL_RULES, RULE_SCHEMA))
    assert_extra_columns_preserved(result_df)
    assert_rows(result_df.select("host", "verdict"), [("a.com", "block")])
