"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve their input columns. ``sf_dir`` contains the tables described in
``shopmill.llm.queries``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmill.llm.decontamination import drop_contaminated
from shopmill.llm.language import LanguageModel
from shopmill.llm.near_duplicates import drop_near_duplicates
from shopmill.llm.queries import pack_for_training, read_table
from shopmill.llm.repeats import remove_repeats
from shopmill.session import ScratchTables


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no language in ``lang``.

    A document's own ``lang`` may be null, but if all labels are null, every document is dropped.
    """
    return LanguageModel.fit(docs).keep_recognised(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate cluster. Rows with null ids are kept."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each passage and drop rows left with null or empty text."""
    deduplicated_df = remove_repeats(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    return deduplicated_df.where(F.col("n_chars") > 0)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item; null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids in chunks, with their positions in 4,096-token sequences."""
    return pack_for_training(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, saving intermediate results as Parquet on shared storage."""
    first_stage, *middle_stages, last_stage = (stage for _, stage in STAGES)
    with ScratchTables(spark) as scratch:
        docs = scratch.store(
            first_stage(spark, read_table(spark, sf_dir, "documents"), sf_dir)
        )
        for stage in middle_stages:
            previous_docs, docs = docs, scratch.store(stage(spark, docs, sf_dir))
            scratch.release(previous_docs)
        return last_stage(spark, scratch.keep(docs), sf_dir)
