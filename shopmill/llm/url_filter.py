"""Allow and block rules for hosts and paths, applied to pages without a join.

A rule's key is its host followed by its path, like ``example.org/en/``. A page's candidate keys
combine its host or a parent domain with a prefix of its path. Bloom filter cascades over the keys
of all pages determine exactly which keys are rules, and which of those are block rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmill.llm.bloom_cascade import BloomCascade
from shopmill.llm.expressions import ascii_lower, let, with_struct_fields

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, the matched ``rule`` and the ``verdict`` for each ``url``.

    ``rules`` has ``action`` ('allow' or 'block'), ``host`` and ``path``. A rule matches its host
    and all subdomains when its path is a prefix of the page's; a null path matches every path, and
    a rule without a host is ignored. The longest rule takes precedence, then the longer host, then
    'block'. If no rule matches, the verdict is ``default``.

    The host follows the first ``://`` and is ASCII-lowercased; the path ends at ``?`` or ``#``.
    Both are empty if the URL is null or has no ``://``. ``pages`` is read again when the result
    is evaluated, and must not contain any new URLs at that point.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"The default must be '{ALLOW}' or '{BLOCK}'.")
    host = ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    rules = rules.where(F.length("host") > 0).select(
        "action", _rule_key(host, path).alias("key")
    )
    # A key can only match a rule with the same shape: (host label count, path length). There is
    # at most one shape per such pair, regardless of the number of rules.
    shape = F.struct(
        F.size(F.split("key.host", r"\.")).alias("labels"),
        F.length("key.path").alias("chars"),
    )
    is_valid_action = F.coalesce(F.col("action").isin(ALLOW, BLOCK), F.lit(False))
    shapes, invalid_count = rules.agg(
        F.collect_set(shape), F.count_if(~is_valid_action)
    ).first()
    if invalid_count:
        raise ValueError(f"{invalid_count} rules are neither '{ALLOW}' nor '{BLOCK}'.")

    url_parts = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    parsed_url = _rule_key(ascii_lower(next(url_parts)), next(url_parts))
    candidate_keys = pages.select(
        F.explode(let(parsed_url, lambda url: _candidate_rule_keys(url, shapes))).alias(
            "key"
        )
    )
    rule_filter = BloomCascade.of(rules, candidate_keys, pages.count() * len(shapes))
    block_filter = BloomCascade.of(rules.where(F.col("action") == BLOCK), rules)

    def evaluate_rules(url: Column) -> Column:
        def with_verdict(rule: Column) -> Column:
            verdict = F.when(block_filter.contains(rule), BLOCK).when(
                rule.isNotNull(), ALLOW
            )
            return url.withField("rule", F.concat(rule.host, rule.path)).withField(
                "verdict", verdict.otherwise(default)
            )

        matching_keys = F.filter(
            _candidate_rule_keys(url, shapes), lambda key: rule_filter.contains(key)
        )
        return let(
            F.array_max(F.transform(matching_keys, _with_precedence))["key"],
            with_verdict,
        )

    return with_struct_fields(pages, let(parsed_url, evaluate_rules))


def _rule_key(host: Column, path: Column) -> Column:
    return F.struct(host.alias("host"), path.alias("path"))


def _candidate_rule_keys(parsed_url: Column, shapes: list[tuple[int, int]]) -> Column:
    """Build one key per shape from the URL's host suffix and path prefix."""
    shapes_sql = ", ".join(
        f"array({num_labels}, {path_length})"
        for num_labels, path_length in sorted(shapes)
    )
    return F.transform(
        F.expr(f"array({shapes_sql})").cast("array<array<int>>"),
        lambda shape: _rule_key(
            F.call_function("substring_index", parsed_url.host, F.lit("."), -shape[0]),
            F.substring(parsed_url.path, 1, shape[1]),
        ),
    )


def _with_precedence(key: Column) -> Column:
    host_length = F.length(key.host)
    return F.struct(host_length + F.length(key.path), host_length, key.alias("key"))
