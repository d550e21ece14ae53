"""Token totals by source, language and tokenizer version, updated incrementally by signed deltas.

``count_tokens`` returns per-document counts. With a sign, these rows are the deltas that a
``TokenTotalsStore`` commits in batches. A commit reads only the batch and the totals, never the
rest of the corpus. Store the output of ``count_tokens`` to delete documents without retokenizing.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmill.llm.arrays import TextBatch
from shopmill.llm.tasks import Columns, with_text_struct
from shopmill.llm.tokens import SLICE_BYTES, Vocabulary
from shopmill.sources import files

KEYS = ("source", "lang", "tokenizer")
MEASURES = ("n_docs", "n_bytes", "n_tokens")
_TOTALS_SCHEMA = ", ".join(
    [*(f"{key} string" for key in KEYS), *(f"{name} long" for name in MEASURES)]
)


def count_tokens(docs: DataFrame, vocabularies: Sequence[Vocabulary]) -> DataFrame:
    """Return one insert delta (``doc_id``, keys and measures) per input row and vocabulary.

    A null text counts as a document with zero bytes and tokens. Rows are not deduplicated.
    """
    encoder_factories = [
        vocabulary.on_executors(docs.sparkSession) for vocabulary in vocabularies
    ]

    def count_batch(texts: TextBatch) -> Columns:
        counts = np.column_stack(
            [get_encoder().count(texts) for get_encoder in encoder_factories]
        )
        return [
            pa.FixedSizeListArray.from_arrays(
                counts.reshape(-1), len(encoder_factories)
            )
        ]

    texts = docs.select("doc_id", "source", "lang", "text")
    with_counts = with_text_struct(
        texts, "tokens", "counts array<long>", count_batch, SLICE_BYTES
    )
    versions = F.lit([vocabulary.version for vocabulary in vocabularies])
    return with_counts.select(
        "doc_id",
        F.col("source").cast("string"),
        F.col("lang").cast("string"),
        F.lit(1).cast("long").alias("n_docs"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.inline(F.arrays_zip(versions, "tokens.counts")).alias(
            "tokenizer", "n_tokens"
        ),
    ).select("doc_id", *KEYS, *MEASURES)


def build_delete_deltas(counts: DataFrame) -> DataFrame:
    """Return the deltas that subtract these ``count_tokens`` rows from the totals."""
    return counts.withColumns({name: -F.col(name) for name in MEASURES})


def build_update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the deltas that replace the ``before`` counts with ``after``. Keys may differ too."""
    return build_delete_deltas(before).unionByName(after)


@dataclass(frozen=True)
class TokenTotalsStore:
    """Versioned totals in a folder. Each commit writes a snapshot, then journals it atomically."""

    spark: SparkSession
    folder: str

    def totals(self) -> DataFrame:
        """Return the totals of every group that has documents. Null keys form their own groups."""
        return self._version(self._journal.latest())

    def is_committed(self, batch_id: str) -> bool:
        return self._is_among(batch_id, self._journal.latest())

    def commit(self, batch_id: str, deltas: DataFrame) -> bool:
        """Apply a batch of deltas idempotently. Return False if ``batch_id`` is already committed.

        A failed commit leaves the totals unchanged and can be retried. A commit fails if a
        concurrent writer commits first, or if it subtracts more than a group's total.
        """
        latest_entry = self._journal.latest()
        if self._is_among(batch_id, latest_entry):
            return False
        commit_number = latest_entry.get("number", 0) + 1
        entry = {"batch_id": batch_id, "version": f"{commit_number}-{uuid.uuid4().hex}"}

        combined = self._version(latest_entry).unionByName(
            deltas.select(*KEYS, *MEASURES)
        )
        totals = combined.groupBy(*KEYS).agg(
            *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in MEASURES]
        )
        totals.where(F.greatest(*map(F.abs, MEASURES)) > 0).write.parquet(
            self._path(entry)
        )
        invalid_groups = self._version(entry).where(
            (F.least(*MEASURES) < 0) | (F.col("n_docs") == 0)
        )
        if group := invalid_groups.first():
            raise ValueError(
                f"Batch {batch_id} takes away what was never added: {group}."
            )

        files.make_folder(self.spark, f"{self._attempts(batch_id)}/{commit_number}")
        self._journal.add(entry, after=latest_entry)
        return True

    @property
    def _journal(self) -> files.Journal:
        return files.Journal(self.spark, f"{self.folder}/commits")

    def _attempts(self, batch_id: str) -> str:
        """Return the folder that records the commit numbers a batch has attempted."""
        return f"{self.folder}/attempts/{hashlib.sha256(batch_id.encode()).hexdigest()}"

    def _is_among(self, batch_id: str, latest_entry: dict[str, Any]) -> bool:
        attempted_numbers = map(
            int, files.children(self.spark, self._attempts(batch_id))
        )
        return any(
            number <= latest_entry.get("number", 0)
            and self._journal.note(number)["batch_id"] == batch_id
            for number in attempted_numbers
        )

    def _path(self, entry: dict[str, Any]) -> str:
        return f"{self.folder}/totals/{entry['version']}"

    def _version(self, entry: dict[str, Any]) -> DataFrame:
        paths = [self._path(entry)] if entry else []
        return self.spark.read.schema(_TOTALS_SCHEMA).parquet(*paths)
