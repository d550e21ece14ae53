"""Language identification with hyperdimensional n-gram profiles.

Based on Joshi, Halseth and Kanerva, "Language Geometry Using Random Indexing" (2016). Each letter
has a random +1/-1 vector. An n-gram binds (multiplies) its letter vectors, each rotated by its
distance from the end. A text bundles (sums) its n-grams, and a language prototype bundles its
texts. Each text is assigned the language whose prototype has the highest cosine similarity.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmill.llm.arrays import GOLDEN_RATIO_64, TextBatch, mix64, run_offsets
from shopmill.llm.expressions import unique_column_name
from shopmill.llm.tasks import (
    Columns,
    with_text_columns,
    map_batches,
    with_text_struct,
    text_slices,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000

_PREDICTION_SCHEMA = "lang_pred string, score double"
_SLICE_BYTES = 2**19
_NGRAM_BATCH_SIZE = 1024
# An unrelated text's cosine similarity is noise, which rarely reaches this many standard deviations.
_NOISE_DEVIATIONS = 4


@dataclass(frozen=True)
class Encoder:
    """Encodes texts as vectors, ignoring case and treating non-letters as word separators.

    Each n-gram is weighted by the rounded square root of its count in the text, so one repeated
    word cannot dominate. Integer weights keep sums exact regardless of summation order.
    """

    dimensions: int = 2048
    ngram: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if not 1 <= self.ngram <= 3:
            raise ValueError("An n-gram has one to three letters.")

    def bundle(
        self, texts: TextBatch, group_ids: np.ndarray, n_groups: int
    ) -> np.ndarray:
        """Sum text vectors into ``n_groups`` rows, adding text ``i`` to row ``group_ids[i]``."""
        alphabet, text_ids, ngrams, counts = self._count_ngrams(texts)
        encoded = pa.array(ngrams).dictionary_encode()
        distinct = encoded.dictionary.to_numpy()
        columns = encoded.indices.to_numpy()
        weights = np.rint(np.sqrt(counts, dtype=np.float32))
        rows = group_ids[text_ids]
        letters = self.letter_vectors(alphabet)
        rotated = [np.roll(letters, distance, axis=1) for distance in range(self.ngram)]

        vectors = np.zeros((n_groups, self.dimensions), np.float32)
        for start in range(0, len(distinct), _NGRAM_BATCH_SIZE):
            ngram_vectors = self._bind(
                distinct[start : start + _NGRAM_BATCH_SIZE], rotated
            )
            idx = np.flatnonzero(
                (columns >= start) & (columns < start + len(ngram_vectors))
            )
            table = np.zeros(n_groups * len(ngram_vectors), np.float32)
            np.add.at(
                table,
                rows[idx] * len(ngram_vectors) + columns[idx] - start,
                weights[idx],
            )
            table = table.reshape(n_groups, -1)
            nonzero_rows = np.flatnonzero(table.any(axis=1))
            vectors[nonzero_rows] += table[nonzero_rows] @ ngram_vectors
        return vectors

    def letter_vectors(self, code_points: np.ndarray) -> np.ndarray:
        """Hash each code point to a +1/-1 vector, so that no shared alphabet is needed."""
        seeds = mix64(code_points.astype(np.uint64) + np.uint64(self.seed << 32))
        steps = GOLDEN_RATIO_64 * np.arange(
            1, self.dimensions // 64 + 2, dtype=np.uint64
        )
        bits = np.unpackbits(
            mix64(seeds[:, None] + steps).astype("<u8").view(np.uint8), axis=1
        )
        return 2 * bits[:, : self.dimensions].astype(np.int8) - 1

    @staticmethod
    def _bind(ngrams: np.ndarray, rotated: list[np.ndarray]) -> np.ndarray:
        product = np.int8(1)
        for letters in rotated:
            ngrams, letter = np.divmod(ngrams, len(letters))
            product = product * letters[letter]
        return product.astype(np.float32)

    def _count_ngrams(self, texts: TextBatch) -> tuple[np.ndarray, ...]:
        """Return the alphabet, text indices, n-grams (in base ``len(alphabet)``) and counts."""
        padded = [f" {text.decode(errors='replace')} " for text in texts]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
        observed = np.flatnonzero(np.bincount(code_points))
        normalized = [
            ord(char.lower()[0]) if char.isalpha() else 32
            for char in map(chr, observed)
        ]
        alphabet, inverse = np.unique(normalized, return_inverse=True)
        symbol_lookup = np.zeros(observed[-1] + 1, np.int64)
        symbol_lookup[observed] = inverse

        lengths = [len(text) for text in padded]
        symbols = symbol_lookup[code_points]
        text_ids = np.repeat(np.arange(len(texts)), lengths)
        keep_mask = (
            (symbols > 0) | np.roll(symbols > 0, 1) | (text_ids != np.roll(text_ids, 1))
        )
        keep_mask[0] = True
        symbols = symbols[keep_mask]
        text_ids = text_ids[keep_mask]

        n_windows = max(0, len(symbols) - self.ngram + 1)
        keys = text_ids[:n_windows].copy()
        for offset in range(self.ngram):
            keys *= len(alphabet)
            keys += symbols[offset : offset + n_windows]
        keys = np.sort(keys[text_ids[:n_windows] == text_ids[self.ngram - 1 :]])
        bounds = run_offsets(keys)
        text_ids, ngrams = np.divmod(keys[bounds[:-1]], len(alphabet) ** self.ngram)
        has_letter = ngrams > 0
        return (
            alphabet,
            text_ids[has_letter],
            ngrams[has_letter],
            np.diff(bounds)[has_letter],
        )


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A classifier holding sorted language labels, each with a unit-norm prototype vector."""

    encoder: Encoder
    languages: tuple[str, ...]
    prototypes: np.ndarray

    @classmethod
    def fit(cls, examples: DataFrame, encoder: Encoder = Encoder()) -> LanguageModel:
        """Fit on all rows with a non-null ``lang`` and at least one letter in ``text``.

        Each task pre-aggregates its rows and emits only one vector per language.
        """

        def sum_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            sums = defaultdict(int)
            for batch in batches:
                for rows in text_slices(batch["text"], _SLICE_BYTES):
                    labels = batch["lang"][rows].dictionary_encode()
                    langs = labels.dictionary.to_pylist()
                    texts = TextBatch.of(batch["text"][rows])
                    vectors = encoder.bundle(
                        texts, labels.indices.to_numpy(), len(langs)
                    )
                    for lang, vector in zip(langs, vectors):
                        sums[lang] += vector.astype(np.int64)
            yield list(sums), list(sums.values())

        labelled = examples.select(F.col("lang").cast("string"), "text").dropna()
        components = F.sort_array(F.collect_list(F.struct("pos", "sum")))
        profiles = (
            map_batches(labelled, "lang string, vector array<long>", sum_by_language)
            .select("lang", F.posexplode("vector"))
            .groupBy("lang", "pos")
            .agg(F.sum("col").alias("sum"))
            .groupBy("lang")
            .agg(components["sum"].alias("vector"))
            .where(F.exists("vector", lambda x: x != 0))
            .orderBy("lang")
            .take(MAX_LANGUAGES + 1)
        )
        if len(profiles) > MAX_LANGUAGES:
            raise ValueError(f"The examples name more than {MAX_LANGUAGES} languages.")
        vectors = np.array([row.vector for row in profiles], float).reshape(
            -1, encoder.dimensions
        )
        prototypes = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return cls(encoder, tuple(row.lang for row in profiles), prototypes)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its cosine similarity ``score`` (0 to 1). Only ``text`` is read.

        Text that is null or has no letters gets 'und' with score 0, as does all text if the model
        has no languages. Ties resolve to the first language in sorted order.
        """
        return with_text_columns(docs, _PREDICTION_SCHEMA, self._nearest, _SLICE_BYTES)

    def keep_recognised(
        self, docs: DataFrame, min_score: float | None = None
    ) -> DataFrame:
        """Keep the rows that score above ``min_score``, which defaults to the noise threshold."""
        if min_score is None:
            min_score = _NOISE_DEVIATIONS / self.encoder.dimensions**0.5
        pred_col = unique_column_name(docs, "prediction")
        scored = with_text_struct(
            docs, pred_col, _PREDICTION_SCHEMA, self._nearest, _SLICE_BYTES
        )
        return scored.where(F.col(pred_col)["score"] > min_score).drop(pred_col)

    def _nearest(self, texts: TextBatch) -> Columns:
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        vectors = self.encoder.bundle(texts, np.arange(len(texts)), len(texts)).astype(
            float
        )
        norms = np.linalg.norm(vectors, axis=1)
        cosines = (vectors @ self.prototypes.T / np.maximum(norms, 1)[:, None]).round(9)
        langs = np.where(
            norms > 0, np.take(self.languages, cosines.argmax(axis=1)), UNDETERMINED
        )
        return langs.tolist(), cosines.max(axis=1).clip(0, 1)
