"""Queries that run the operators with production settings on a directory of ``NAME.parquet`` tables.

=============  ====================================================
``documents``  ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``
``labels``     ``doc_id`` and ``quality`` (0 or 1) for some documents
``benchmark``  test items: ``item_id``, ``text``
``pages``      crawled pages: ``page_id``, ``url``
=============  ====================================================

Each query reports on every row, with digests in place of texts and tokens, so that runs can be
audited and compared cheaply.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmill.llm.decontamination import find_contamination
from shopmill.llm.expressions import bytes_outside_spans, total_span_bytes
from shopmill.llm.language import LanguageModel
from shopmill.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from shopmill.llm.packing import pack_documents
from shopmill.llm.quality_model import QualityModel
from shopmill.llm.quality_rules import REPEATED_PHRASES, TOO_SHORT, apply_rules
from shopmill.llm.repeats import find_repeats
from shopmill.llm.tokens import Vocabulary
from shopmill.llm.url_filter import ALLOW, BLOCK, apply_url_rules

# Each rule is (action, host, path).
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
MIN_QUALITY_SCORE = 0.7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return true for the 25% of documents that are held out from model training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule and verdict (allow by default)."""
    rules = pa.table(list(zip(*URL_RULES)), ["action", "host", "path"])
    results = apply_url_rules(
        read_table(spark, data_dir, "pages"), spark.createDataFrame(rules)
    )
    return results.select("page_id", "host", "path", "rule", "verdict")


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and failed rules.

    ``base_failed`` flags documents that are too short or have too many repeated phrases.
    """
    results = apply_rules(read_table(spark, data_dir, "documents"))
    base_rules = F.lit([TOO_SHORT.name, REPEATED_PHRASES.name])
    return results.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        F.concat_ws(",", "failed_rules").alias("failed_rules"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the 4,096-token training sequences."""
    return pack_for_training(read_table(spark, data_dir, "documents")).drop("ids")


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack documents with the production tokenizer and add a checksum of each chunk's token ids."""
    return pack_documents(
        docs, Vocabulary.read(TOKENIZER_FILE), END_OF_DOCUMENT_ID
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using prototypes fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    predictions = LanguageModel.fit(docs.where(~is_held_out())).predict(docs)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what substring deduplication removes from each document.

    Only the first occurrence of each 100-byte substring is kept.
    """
    spans = F.col("repeated_spans")
    return find_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        total_span_bytes(spans).alias("n_removed"),
        F.size(spans).cast("long").alias("n_spans"),
        F.sha2(bytes_outside_spans(F.col("text"), spans), 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is good, fitting on the training split."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = QualityModel.fit(docs, labels.where(~is_held_out())).score(docs)
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    sorted_item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", sorted_item_ids), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at a word-bigram Jaccard threshold of 0.8."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, SimilarityConfig(shingle_words=2))
