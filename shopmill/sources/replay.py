"""Replay archived files and messages into a landing directory or topic, in batches.

Spark writes all the data once to a staging directory next to the destination. Each batch is then
moved into place by renaming, so a running stream never sees a partially written file.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmill.functions.dates import time_literal
from shopmill.sources import files
from shopmill.sources.landing import DELIVERY
from shopmill.sources.topics import (
    MESSAGE_SCHEMA,
    SEGMENT,
    FolderTopic,
    repartition_small_input,
)

LINES_PER_PART = 500_000


@dataclass(frozen=True)
class FileReplay:
    """Archived files staged for delivery to a landing directory."""

    spark: SparkSession
    waiting: str
    folder: str

    @classmethod
    def prepare(
        cls,
        df: DataFrame,
        landing_path: str,
        *,
        header: bool,
        lines_per_part: int = LINES_PER_PART,
    ) -> FileReplay:
        """Rebuild and stage text files from (``file_name``, ``line_no``, ``line_text``) rows.

        Large files are split into part files so that no task has to hold an entire file. If
        ``header`` is true, each part starts with the original file's first line.
        """
        spark = df.sparkSession
        parts_df = df.withColumn("part", F.floor(F.col("line_no") / lines_per_part))
        if header:
            parts_df = _with_header_in_each_part(parts_df)
        staging_path = _make_staging_path(landing_path)
        (
            parts_df.withColumnRenamed("file_name", DELIVERY)
            .repartition(DELIVERY, "part")
            .sortWithinPartitions(DELIVERY, "part", "line_no")
            .drop("line_no")
            .write.partitionBy(DELIVERY, "part")
            .text(staging_path)
        )
        files.make_folder(spark, landing_path)
        return cls(spark, staging_path, landing_path)

    def drops(self, num_batches: int) -> Iterator[int]:
        """Deliver the files in name order in ``num_batches`` even batches, yielding after each."""
        names = [
            name for name in files.children(self.spark, self.waiting) if "=" in name
        ]
        for i in range(num_batches):
            for name in names[
                i * len(names) // num_batches : (i + 1) * len(names) // num_batches
            ]:
                files.move(
                    self.spark, f"{self.waiting}/{name}", f"{self.folder}/{name}"
                )
            yield i

    def drop_all(self) -> None:
        """Deliver all files at once, with a single rename."""
        files.move(
            self.spark, self.waiting, f"{self.folder}/{self.waiting.rpartition('-')[2]}"
        )


@dataclass(frozen=True)
class MessageReplay:
    """Archived messages staged for publishing to a topic."""

    spark: SparkSession
    waiting: str
    topic: FolderTopic
    groups: int

    @classmethod
    def prepare(
        cls,
        messages_df: DataFrame,
        topic: FolderTopic,
        boundaries: Sequence[datetime] = (),
    ) -> MessageReplay:
        """Stage messages in segments by ``msg_time``, starting a new segment at each boundary."""
        spark = messages_df.sparkSession
        boundary_flags = [
            (F.col("msg_time") >= time_literal(ts)).cast("int") for ts in boundaries
        ]
        segment_id = sum(boundary_flags, F.lit(0)).alias(SEGMENT)
        segmented_df = repartition_small_input(messages_df).select(
            *MESSAGE_SCHEMA.names, segment_id
        )
        staging_path = _make_staging_path(topic.path)
        segmented_df.write.partitionBy(SEGMENT).parquet(staging_path)
        files.make_folder(spark, topic.path)
        return cls(spark, staging_path, topic, len(boundaries) + 1)

    def arrivals(self) -> Iterator[int]:
        """Publish the segments in order, yielding after each."""
        for segment_id in range(self.groups):
            segment_path = f"{self.waiting}/{SEGMENT}={segment_id}"
            if files.exists(self.spark, segment_path):
                files.move(self.spark, segment_path, self.topic.next_folder(self.spark))
            yield segment_id


def split_time_range(messages_df: DataFrame, num_intervals: int) -> list[datetime]:
    """Return the boundaries that split the ``msg_time`` range into equal intervals."""
    min_time, max_time = messages_df.agg(F.min("msg_time"), F.max("msg_time")).first()
    if min_time is None:
        return []
    return [
        min_time + (max_time - min_time) * i / num_intervals
        for i in range(1, num_intervals)
    ]


def _make_staging_path(target_path: str) -> str:
    return f"{target_path.rstrip('/')}-waiting-{uuid.uuid4().hex[:8]}"


def _with_header_in_each_part(parts_df: DataFrame) -> DataFrame:
    is_header = F.col("line_no") == 1
    headers_df = parts_df.where(is_header).select("file_name", "line_text")
    part_headers_df = (
        parts_df.groupBy("file_name", "part")
        .agg((F.min("line_no") - 1).alias("line_no"))
        .join(headers_df, "file_name", "left")
        .fillna("", "line_text")
    )
    return parts_df.where(~is_header).unionByName(part_headers_df)
