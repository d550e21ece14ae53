"""Message topics, backed by a broker or a directory, used as sources by all streaming jobs."""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, TimestampNTZType

from shopmill.session import estimated_bytes
from shopmill.sources import files
from shopmill.tables import extend_schema, build_schema

POSITION_SCHEMA = build_schema(
    msg_partition=LongType(), msg_offset=LongType(), msg_time=TimestampNTZType()
)
MESSAGE_SCHEMA = extend_schema(POSITION_SCHEMA, value=BinaryType())

POSITION = tuple(POSITION_SCHEMA.names)
# Messages are ordered by producer timestamp, with partition and offset as tiebreakers.
MESSAGE_ORDER = ("msg_time", "msg_partition", "msg_offset")

SEGMENT = "segment"

_MIN_BYTES_PER_TASK = 256 * 2**10
_MIN_SPLITTABLE_BYTES = 4 * 2**20


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition stored messages when their files are too small to be split across all cores.

    Messages compress well but are expensive to decode. Large inputs are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(df)
    num_partitions = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    if num_partitions < 2 or size_bytes > num_cores * _MIN_SPLITTABLE_BYTES:
        return df
    return df.repartition(num_partitions, *POSITION)


class StartingOffset(Enum):
    """The offset a consumer starts from when it has no checkpoint."""

    EARLIEST = "earliest"
    LATEST = "latest"


class Topic(Protocol):
    def subscribe(
        self,
        spark: SparkSession,
        checkpoint: str,
        start: StartingOffset = StartingOffset.EARLIEST,
    ) -> DataFrame:
        """Return a stream of ``MESSAGE_SCHEMA`` rows for the consumer that owns ``checkpoint``."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files in subdirectories ``segment=0``, ``segment=1`` and so on.

    Used for backfills from archived messages and in environments without a broker.
    """

    path: str
    batch_bytes: int | None = None

    def subscribe(
        self,
        spark: SparkSession,
        checkpoint: str,
        start: StartingOffset = StartingOffset.EARLIEST,
    ) -> DataFrame:
        if not files.exists(spark, self.path):
            raise FileNotFoundError(f"There is no topic at {self.path}.")
        reader = spark.readStream.options(
            **files.stream_options(spark, self.batch_bytes)
        )
        messages_df = reader.schema(MESSAGE_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )
        if start is StartingOffset.EARLIEST:
            return messages_df
        segment_str = F.regexp_extract(
            "_metadata.file_path", f"/{SEGMENT}=([0-9]+)/[^/]+$", 1
        )
        segment_error = F.raise_error(
            "To start from the latest, every file must be in a segment."
        )
        segment_id = F.coalesce(segment_str.try_cast("long"), segment_error)
        return messages_df.where(segment_id >= self._first_new(spark, checkpoint))

    def publish(self, messages_df: DataFrame) -> None:
        """Append messages to the topic as a new segment."""
        segment_path = self.next_folder(messages_df.sparkSession)
        messages_df.select(*MESSAGE_SCHEMA.names).write.parquet(segment_path)

    def next_folder(self, spark: SparkSession) -> str:
        return f"{self.path}/{SEGMENT}={self._next_segment(spark)}"

    def _next_segment(self, spark: SparkSession) -> int:
        name_parts = (name.partition("=") for name in files.children(spark, self.path))
        return 1 + max(
            (int(value) for key, _, value in name_parts if key == SEGMENT), default=-1
        )

    def _first_new(self, spark: SparkSession, checkpoint: str) -> int:
        """Return the next segment as of the consumer's first run, saved so restarts skip no data."""
        offset_path = (
            f"{checkpoint}/start-{self.path.rstrip('/').rpartition('/')[2]}.json"
        )
        if not files.exists(spark, offset_path):
            files.write_json(spark, offset_path, self._next_segment(spark))
        return files.read_json(spark, offset_path)
