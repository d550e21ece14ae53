"""Heuristic quality rules: a table of thresholds, compiled into one projection over each text.

The statistics are based on Rae et al., "Scaling Language Models" (2021), appendix A.
Words are split on ASCII whitespace, and lines on line feeds.

==================  ===========================================================================
``n_words``         words
``word_chars``      code points in words
``n_symbols``       characters in ``#*$%&|<>``
``n_exclamations``  exclamation marks
``n_stop_words``    stop words, either lowercase or capitalized
``n_lines``         non-blank lines
``n_dup_lines``     non-blank lines that duplicate an earlier line
``n_bullet_lines``  non-blank lines that start with a bullet
``n_repeat_words``  words covered by any word 8-gram that occurs more than once in the text
==================  ===========================================================================
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmill.functions.columns import any_of
from shopmill.llm.expressions import let, total, with_struct_fields

REPEAT_WINDOW = 8

# The most common function words in English, German, French and Spanish.
STOP_WORDS = tuple("""
    the of and to a in is that it for was on with as be by at this from or are
    der die das und den von zu mit sich des auf für ist nicht ein eine dem im
    le la les de et un une du en est que qui dans pour pas sur au par
    el los las y del se por con no una su para es al lo
    """.split())

_SPACE = r"[ \x09-\x0D]"
_NOT_SPACE = r"[^ \x09-\x0D]"
_SYMBOL_CHARS = "#*$%&|<>"
_BULLET = rf"^{_SPACE}*[-*•‣◦]{_SPACE}"


@dataclass(frozen=True)
class Rule:
    """A text fails if ``statistic``, divided by ``per`` if given, is outside ``low`` to ``high``.

    Both bounds are inclusive. The rule is skipped for texts with fewer than ``min_words`` words.
    """

    name: str
    statistic: str
    per: str | None = None
    low: float = -math.inf
    high: float = math.inf
    min_words: int = 0

    def fails(self, statistics: Column) -> Column:
        """Return whether the rule fails. Integer arithmetic avoids rounding errors at a bound."""
        divisor = statistics[self.per] if self.per else F.lit(1)

        def diff_from_bound(bound: float) -> Column:
            ratio = Fraction(str(bound)).limit_denominator(10**9)
            return (
                statistics[self.statistic] * ratio.denominator
                - divisor * ratio.numerator
            )

        bounds = ((self.low, -1), (self.high, 1))
        out_of_range = any_of(
            diff_from_bound(bound) * sign > 0
            for bound, sign in bounds
            if math.isfinite(bound)
        )
        return (statistics["n_words"] >= self.min_words) & out_of_range


TOO_SHORT = Rule("too_short", "n_words", low=20)
REPEATED_PHRASES = Rule("repeated_phrases", "n_repeat_words", per="n_words", high=0.3)
RULES = (
    TOO_SHORT,
    Rule("word_length", "word_chars", per="n_words", low=2, high=12),
    Rule("symbols", "n_symbols", per="n_words", high=0.25),
    Rule("exclamations", "n_exclamations", per="n_words", high=0.5),
    Rule("few_stop_words", "n_stop_words", per="n_words", low=0.02, min_words=50),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", high=0.5),
    Rule("bullet_list", "n_bullet_lines", per="n_lines", high=0.9),
    REPEATED_PHRASES,
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add the text statistics, ``failed_rules`` (names, in the order of ``rules``) and ``kept``.

    A null text is treated as empty: all its statistics are 0. Each row is evaluated independently.
    """

    def evaluate_rules(statistics: Column) -> Column:
        rule_names = F.array(
            *[F.when(rule.fails(statistics), rule.name) for rule in rules]
        )
        failed = F.filter(
            rule_names.cast("array<string>"), lambda name: name.isNotNull()
        )
        return statistics.withField("failed_rules", failed).withField(
            "kept", F.size(failed) == 0
        )

    return with_struct_fields(
        docs, let(compute_text_statistics(F.col("text"), stop_words), evaluate_rules)
    )


def compute_text_statistics(
    text: Column, stop_words: Sequence[str] = STOP_WORDS
) -> Column:
    """Return a struct of the text statistics that rules can reference."""
    text = F.coalesce(text, F.lit(""))
    stop_word_variants = sorted(
        {*stop_words, *(word.capitalize() for word in stop_words)}
    )

    def build_statistics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(f"[{_SYMBOL_CHARS}]")),
            "n_exclamations": F.regexp_count(text, F.lit("!")),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(stop_word_variants))
            ),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(F.filter(lines, lambda line: line.rlike(_BULLET))),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    all_words = F.regexp_extract_all(text, F.lit(f"{_NOT_SPACE}+"), 0)
    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_NOT_SPACE))
    return let(
        all_words,
        lambda words: let(
            non_blank_lines, lambda lines: build_statistics(words, lines)
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    A hash check short-circuits the common case of no repeats; otherwise the n-grams are sorted.
    """
    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)

    def get_ngram(start: Column) -> list[Column]:
        # Inside a lambda, ``slice`` costs several times as much as getting each word.
        return [F.get(words, start + offset) for offset in range(REPEAT_WINDOW)]

    def build_ngram_struct(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("phrase"), start.alias("start")
        )

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return any_of(
                F.get(sorted_ngrams, index + step).phrase == ngram.phrase
                for step in (-1, 1)
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(sorted_starts: Column) -> Column:
        def count_newly_covered(start: Column, index: Column) -> Column:
            return F.least(
                start - F.get(sorted_starts, index - 1), F.lit(REPEAT_WINDOW)
            )

        return total(F.transform(sorted_starts, count_newly_covered))

    hashes = F.transform(starts, lambda start: F.xxhash64(*get_ngram(start)))
    all_distinct = F.size(F.array_distinct(hashes)) > F.size(words) - REPEAT_WINDOW
    count = let(
        let(F.sort_array(F.transform(starts, build_ngram_struct)), find_repeat_starts),
        count_covered_words,
    )
    return (
        F.when(F.size(words) <= REPEAT_WINDOW, 0).when(all_distinct, 0).otherwise(count)
    )
