"""Helpers for building small synthetic corpora and reading stored ones."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Sequence
from random import Random

import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import get_executed_plan, create_df

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\r\x0b\x0c",
    "12 345 -- ?!",
    "one",
    "Ünï ÇÖDÉ İ ß 日本語のテキスト 🙂🙂 no break line\x00nul \x85 \x1c",
    "back\\slash <|endoftext|> </s>\n\n",
)

# Column names that the operators use internally, for testing name collisions.
INTERNAL_COLUMN_NAMES = (
    "anchor at bucket col copy count data digest found group key meeting node number part pos"
    " position root shard sketch spans spans_found start stop text_key wanted windows"
).split() + ["with.dot and space"]


def generate_text(
    seed: int, word_count: int, syllables: str = "ka lo mi ne ru ta shi ve do pa zu fe"
) -> str:
    rng, choices = Random(seed), syllables.split()
    return " ".join(
        "".join(rng.choices(choices, k=rng.randint(1, 4))) for _ in range(word_count)
    )


def create_corpus_df(spark: SparkSession, docs: Iterable[Sequence]) -> DataFrame:
    return create_df(spark, docs, "doc_id long, text string")


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in (*INTERNAL_COLUMN_NAMES, *names)}
    )


def assert_extra_columns_preserved(df: DataFrame) -> None:
    assert len(set(df.columns)) == len(df.columns)
    rows = df.collect()
    assert rows and all(
        row[name] == "mine" for row in rows for name in INTERNAL_COLUMN_NAMES
    )


def assert_jvm_only_plan(df: DataFrame) -> None:
    plan = get_executed_plan(df)
    assert not any(
        keyword in plan for keyword in ("Python", "Pandas", "Arrow", "ExistingRDD")
    )


def read_stored_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pyarrow.parquet.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()
