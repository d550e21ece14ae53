"""Brute-force reference implementations that compute expected operator output on small inputs."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import combinations, groupby

Doc = tuple[int, str | None]


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def runs(flags: Iterable[int]) -> list[tuple[int, int]]:
    spans, offset = [], 0
    for flag, group in groupby(flags):
        length = len(list(group))
        if flag:
            spans.append((offset, offset + length))
        offset += length
    return spans


def evaluate_url_rules(
    url: str | None, rules: Sequence[tuple[str, str, str]], default_action: str
) -> tuple:
    host_and_path = (url or "").partition("://")[2]
    host_and_path = host_and_path.partition("?")[0].partition("#")[0]
    host, slash, path = host_and_path.partition("/")
    host, path = lower_ascii(host), slash + path
    matching_rules = [
        (len(domain + path_prefix), len(domain), action, domain + path_prefix)
        for action, domain, path_prefix in rules
        if (host == domain or host.endswith(f".{domain}"))
        and path.startswith(path_prefix)
    ]
    *_, action, rule = max(matching_rules, default=(default_action, None))
    return host, path, rule, action


def text_statistics(text: str | None) -> tuple[int, ...]:
    """Count words, code points in words, symbols, duplicate lines and words in repeated 8-grams."""
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(8)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def repeated_spans(
    docs: Sequence[Doc], length: int
) -> dict[int, list[tuple[int, int]]]:
    seen, spans = set(), {}
    for doc_id, text in sorted(docs, key=lambda doc: doc[0]):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                duplicate_mask[start : start + length] = b"\1" * length
            seen.add(window)
        spans[doc_id] = runs(duplicate_mask)
    return spans


def remove_spans(text: str | None, spans: Sequence[tuple[int, int]]) -> bytes:
    data = bytearray((text or "").encode())
    for start, stop in reversed(spans):
        del data[start:stop]
    return bytes(data)


def contamination(
    docs: Sequence[Doc], items: Sequence[Doc], ngram_size: int
) -> list[tuple]:
    """Return each document's id, word count, hit word count, hit spans and matched item ids."""

    def find_words(text: str | None) -> list[re.Match]:
        return list(
            re.finditer(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text).encode())
        )

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = [match[0] for match in find_words(text)]
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + ngram_size])].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))

    results = []
    for doc_id, text in docs:
        matches = find_words(text)
        words, hit_mask, matched_ids = (
            [match[0] for match in matches],
            [0] * len(matches),
            set(),
        )
        for length in lengths:
            for start in range(len(words) - length + 1):
                if (ngram := tuple(words[start : start + length])) in item_ids_by_ngram:
                    hit_mask[start : start + length] = [1] * length
                    matched_ids |= item_ids_by_ngram[ngram]
        spans = [
            (matches[first].start(), matches[stop - 1].end())
            for first, stop in runs(hit_mask)
        ]
        results.append(
            (doc_id, len(words), sum(hit_mask), spans, sorted(matched_ids - {None}))
        )
    return results


def get_shingles(text: str | None, shingle_size: int) -> frozenset[str]:
    words = split_on_whitespace(lower_ascii(text))
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    return frozenset(" ".join(words[start : start + shingle_size]) for start in starts)


def near_duplicate_groups(
    docs: Sequence[Doc], shingle_size: int, threshold: str = "0.8"
) -> list[tuple]:
    shingles = {doc_id: get_shingles(text, shingle_size) for doc_id, text in docs}
    roots = {doc_id: doc_id for doc_id in shingles}
    numerator, denominator = Fraction(threshold).as_integer_ratio()
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        if denominator * min(len(left), len(right)) < numerator * max(
            len(left), len(right), 1
        ):
            continue
        overlap = len(left & right)
        if denominator * overlap >= numerator * (len(left) + len(right) - overlap):
            min_root, max_root = sorted((roots[left_id], roots[right_id]))
            roots = {
                node: min_root if root == max_root else root
                for node, root in roots.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in shingles
    ]
