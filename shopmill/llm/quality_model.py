"""A text quality classifier that compares compressed sizes under two zstandard dictionaries.

One dictionary is trained on good text and one on bad. A text's *margin* is its compressed size
with the bad dictionary minus its size with the good one, per byte of text. Platt scaling, fitted
on out-of-fold margins, converts the margin into the probability that the text is good.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

import numpy as np
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmill.llm.arrays import TextBatch
from shopmill.llm.tasks import Columns, with_text_columns

SAMPLE_ROWS = 2_000
SAMPLE_BYTES = 2**22
DICTIONARY_BYTES = 2**16

# Compress in blocks; otherwise a long text would mostly back-reference itself, not the dictionary.
_BLOCK_BYTES = 1024
_COMPRESSION_LEVEL = 3
_FOLDS = 3
# Scaled margins grow only logarithmically beyond this, so that outliers cannot distort the fit.
_MARGIN_SCALE = 0.02


@dataclass(frozen=True)
class CompressionDictionaries:
    bad: bytes = field(repr=False)
    good: bytes = field(repr=False)

    @classmethod
    def of(
        cls, examples: Sequence[tuple[bytes, int]], dictionary_bytes: int
    ) -> CompressionDictionaries:
        texts_by_label = (
            [text for text, label in examples if label == target] for target in (0, 1)
        )
        return cls(
            *(_train_dictionary(texts, dictionary_bytes) for texts in texts_by_label)
        )

    def margins(self, texts: Iterable[bytes]) -> np.ndarray:
        """Return bytes saved by the good dictionary over the bad, per input byte; 0 if empty."""
        compress_bad, compress_good = (
            _build_compressor(dictionary).compress
            for dictionary in (self.bad, self.good)
        )

        def compute_margin(text: bytes) -> float:
            bytes_saved = sum(
                len(compress_bad(block)) - len(compress_good(block))
                for block in _split_into_blocks(text)
            )
            return bytes_saved / max(1, len(text))

        return np.fromiter(map(compute_margin, texts), float)


@dataclass(frozen=True)
class QualityModel:
    dictionaries: CompressionDictionaries
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_rows: int = SAMPLE_ROWS,
        sample_bytes: int = SAMPLE_BYTES,
        dictionary_bytes: int = DICTIONARY_BYTES,
    ) -> QualityModel:
        """Train on the documents whose ``quality`` in ``labels`` is 0 (bad) or 1 (good).

        Whole texts are sampled by a hash of their id, up to ``sample_rows`` and ``sample_bytes``
        per class. Null ids, null or conflicting labels and empty texts are ignored, and duplicate
        rows count once. If a class has no examples, all texts get the same score.
        """
        examples = _sample_labeled_texts(docs, labels, sample_rows, sample_bytes)
        sample_labels = np.array([label for _, label in examples])
        margins = np.zeros(len(examples))
        if len(set(sample_labels)) < 2:
            return cls(
                CompressionDictionaries(b"", b""), *_fit_sigmoid(margins, sample_labels)
            )
        for fold in range(_FOLDS):
            train_examples = [
                example for i, example in enumerate(examples) if i % _FOLDS != fold
            ]
            held_out_texts = (text for text, _ in examples[fold::_FOLDS])
            margins[fold::_FOLDS] = CompressionDictionaries.of(
                train_examples, dictionary_bytes
            ).margins(held_out_texts)
        return cls(
            CompressionDictionaries.of(examples, dictionary_bytes),
            *_fit_sigmoid(margins, sample_labels),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (0 to 1) and ``margin``. Reads only ``text``, treating null as empty."""
        return with_text_columns(docs, "score double, margin double", self._score)

    def _score(self, texts: TextBatch) -> Columns:
        margins = self.dictionaries.margins(texts)
        return _sigmoid(self.slope * _scale_margins(margins) + self.intercept), margins


def _sample_labeled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> list[tuple[bytes, int]]:
    """Sample (text, label) pairs, bad class first. Only ids and the selected texts are shuffled."""
    valid_labels = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("highest"))
        .where("quality = highest")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .select("doc_id", "quality")
    )
    sort_keys = (F.xxhash64("doc_id"), "doc_id")
    bad, good = (
        valid_labels.where(F.col("quality") == q).orderBy(*sort_keys).limit(max_rows)
        for q in (0, 1)
    )
    texts = docs.select("doc_id", F.col("text").cast("binary"))
    candidates = texts.join(F.broadcast(bad.union(good)), "doc_id")
    candidates = candidates.where(F.length("text").between(1, max_bytes)).distinct()
    cumulative_bytes = F.sum(F.length("text")).over(
        Window.partitionBy("quality").orderBy(*sort_keys, "text")
    )
    sample = (
        candidates.withColumn("so_far", cumulative_bytes)
        .where(F.col("so_far") <= max_bytes)
        .collect()
    )
    sample.sort(key=lambda row: (row.quality, row.so_far))
    return [(bytes(row.text), row.quality) for row in sample]


def _split_into_blocks(text: bytes) -> list[bytes]:
    n_blocks = -(-len(text) // _BLOCK_BYTES)
    return [
        text[len(text) * i // n_blocks : len(text) * (i + 1) // n_blocks]
        for i in range(n_blocks)
    ]


def _train_dictionary(texts: list[bytes], dictionary_bytes: int) -> bytes:
    blocks = [block for text in texts for block in _split_into_blocks(text)]
    try:
        return zstandard.train_dictionary(
            dictionary_bytes, blocks, k=256, d=8, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few blocks, so fall back to using them as a raw dictionary.
        return b"".join(blocks)[-dictionary_bytes:]


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL,
        dict_data=zstandard.ZstdCompressionDict(dictionary),
        write_dict_id=False,
    )


def _scale_margins(margins: np.ndarray) -> np.ndarray:
    return np.arcsinh(margins / _MARGIN_SCALE)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit slope and intercept by Newton's method. Platt's smoothed targets keep both finite."""
    n_good = np.sum(labels == 1)
    n_bad = np.sum(labels == 0)
    targets = np.where(labels == 1, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    features = np.column_stack((_scale_margins(margins), np.ones(len(margins))))
    weights = np.zeros(2)
    for _ in range(100):
        probabilities = _sigmoid(features @ weights)
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (targets - probabilities))
        weights += step / max(1.0, np.abs(step).max())
    return float(weights[0]), float(weights[1])
