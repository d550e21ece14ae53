"""Tokenization with a pretrained ``tokenizers`` vocabulary, caching the ids of distinct words."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shopmill.llm.arrays import TextBatch, hash_spans, mix64, lengths_to_offsets
from shopmill.llm.words import byte_class

# Larger slices batch more words into each lookup.
SLICE_BYTES = 2**23

_REMEMBERED_BYTES = 2**25
_SLOTS = 2**22
_WORDS_AT_ONCE = 2**10

_GAP = byte_class(rb"[ \n]")
# Leading UTF-8 bytes of characters that cannot be whitespace.
_OPENS_WORD = byte_class(rb"[!-~\xc3-\xe0\xe4-\xf4]")
_LETTER = byte_class(rb"[A-Za-z]")
_STOP = byte_class(rb"[.,!?;:]")
_PROBE = "It's one,  two...\n\n Three!? 4.50 café; é́ ́ΟΔΟΣ. 日本語 x  y\t z.\r\nEnd "


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer definition. ``version`` changes whenever the definition does."""

    version: str
    definition: str = field(repr=False)

    @classmethod
    def read(cls, file: str, folder: str | None = None) -> Vocabulary:
        """Read a ``tokenizers`` JSON file; relative paths resolve in ``folder`` or TOKENIZER_DIR."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), file)
        content = path.read_bytes()
        return cls(
            f"{path.stem}@{hashlib.sha256(content).hexdigest()[:12]}", content.decode()
        )

    def on_executors(self, spark: SparkSession) -> Callable[[], TextEncoder]:
        """Return a function that gets the worker process's cached encoder.

        The definition is broadcast, so executors do not need access to the file.
        """
        broadcast_definition = spark.sparkContext.broadcast(self.definition)
        return lambda: _get_encoder(broadcast_definition.value)


class TextEncoder:
    """Produces the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, many times faster.

    Texts are split before words and their trailing punctuation, where word-based pre-tokenizers
    also split, and each segment's token ids are cached. If splitting changes how the tokenizer
    encodes a probe string, the encoder falls back to whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Empty slots point to row 0, a sentinel that matches no segment.
        self._slots = np.zeros(_SLOTS, np.int32)
        self._words = pa.array([b""], pa.binary())
        self._ids = pa.array([[]], pa.list_(pa.int32()))
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = TextBatch.of(pa.array([" a ".join([_PROBE, *added_tokens])]))
        self.cuts_words = True
        self.cuts_words = self.encode(probe) == self._encode_each(probe.to_arrow())

    def encode(self, texts: TextBatch) -> pa.ListArray:
        """Return the token ids of each text."""
        id_table, segment_rows, offsets = self._look_up(texts)
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), id_table.take(segment_rows).flatten()
        )

    def count(self, texts: TextBatch) -> np.ndarray:
        """Return the token count of each text."""
        return np.diff(self._look_up(texts)[2])

    def _look_up(self, texts: TextBatch) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        """Return a token id table, each segment's row in it, and the token offsets of the texts."""
        boundaries = (
            _find_word_boundaries(texts)
            if self.cuts_words
            else np.unique(texts.offsets)
        )
        segments = TextBatch(texts.data, boundaries).to_arrow().dictionary_encode()
        id_table = self._ids_of(segments.dictionary)
        segment_rows = segments.indices.to_numpy()
        lengths = pc.list_value_length(id_table).to_numpy().take(segment_rows)
        return (
            id_table,
            segment_rows,
            lengths_to_offsets(lengths)[np.searchsorted(boundaries, texts.offsets)],
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word, encoding only cache misses.

        A lookup probes two hash table slots and compares bytes to rule out collisions.
        """
        word_batch = TextBatch.of(words)
        hashes = mix64(
            hash_spans(
                word_batch.data, word_batch.offsets[:-1], np.diff(word_batch.offsets)
            )
        )
        first_slots, second_slots = (
            (hashes >> shift).astype(np.int64) % _SLOTS for shift in (1, 32)
        )
        rows = np.full(len(words), -1)
        for candidate_rows in (self._slots[first_slots], self._slots[second_slots]):
            is_hit = pc.equal(self._words.take(candidate_rows), words).to_numpy(
                zero_copy_only=False
            )
            rows[is_hit] = candidate_rows[is_hit]

        misses = np.flatnonzero(rows < 0)
        rows[misses] = len(self._words) + np.arange(len(misses))
        id_table = pa.concat_arrays([self._ids, self._encode_each(words.take(misses))])
        # Frequent words appear early, so little is lost by skipping inserts once the cache is full.
        if self._words.nbytes + id_table.nbytes < _REMEMBERED_BYTES:
            self._words, self._ids = (
                pa.concat_arrays([self._words, words.take(misses)]),
                id_table,
            )
            slots = np.where(
                self._slots[first_slots[misses]],
                second_slots[misses],
                first_slots[misses],
            )
            is_free = self._slots[slots] == 0
            self._slots[slots[is_free]] = rows[misses[is_free]]
        return id_table.take(rows)

    def _encode_each(self, segments: pa.Array) -> pa.ListArray:
        encoded = [self._ids[:0]]
        for start in range(0, len(segments), _WORDS_AT_ONCE):
            batch = segments[start : start + _WORDS_AT_ONCE].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                [segment.decode(errors="replace") for segment in batch],
                add_special_tokens=False,
            )
            encoded.append(
                pa.array([encoding.ids for encoding in encodings], self._ids.type)
            )
        return pa.concat_arrays(encoded)


def _find_word_boundaries(texts: TextBatch) -> np.ndarray:
    data = texts.data.tobytes()
    is_separator, can_start_word, is_letter, is_punctuation = (
        np.frombuffer(data.translate(table), bool)
        for table in (_GAP, _OPENS_WORD, _LETTER, _STOP)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = is_separator[:-1] & can_start_word[1:]
    is_boundary[texts.offsets - 1] = False
    is_boundary[1:-1] |= is_letter[:-1] & is_punctuation[1:]
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


@lru_cache(maxsize=4)
def _get_encoder(definition: str) -> TextEncoder:
    # A task has one core, but by default tokenizers starts a thread for every core of the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(definition)
