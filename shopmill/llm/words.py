"""Vectorized word splitting for batches of texts."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shopmill.llm.arrays import TextBatch, hash_spans


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


NOT_SPACE = byte_class(rb"[^ \t-\r]")
ALPHANUMERIC_OR_NOT_ASCII = byte_class(rb"[0-9a-z\x80-\xff]")


@dataclass(frozen=True)
class WordSpans:
    """Words as byte spans of ``data``. Text ``i`` contains words ``offsets[i]:offsets[i + 1]``."""

    data: TextBatch
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: TextBatch, word_bytes: bytes) -> WordSpans:
        """Lowercase ASCII letters and find the maximal runs of ``word_bytes`` within each text."""
        lowercased = texts.data.tobytes().lower()
        is_word_byte = np.frombuffer(lowercased.translate(word_bytes), bool)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[texts.offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        stops = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        data = TextBatch(np.frombuffer(lowercased, np.uint8), texts.offsets)
        return cls(data, starts, stops, np.searchsorted(starts, texts.offsets))

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data.data, self.starts, self.stops - self.starts)

    def spellings(self, word_indices: np.ndarray) -> pa.Array:
        starts = self.starts[word_indices]
        return self.data.excerpts(starts, self.stops[word_indices] - starts).to_arrow()
