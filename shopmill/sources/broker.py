"""Kafka topic sources. Requires Spark's ``spark-sql-kafka-0-10`` package."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmill.sources.topics import StartingOffset

_BATCH_MESSAGES_PER_CORE = 5_000_000

# The Kafka client's JAAS login module for each SASL mechanism.
_LOGIN_MODULES = {
    "PLAIN": "org.apache.kafka.common.security.plain.PlainLoginModule",
    "SCRAM-SHA-256": "org.apache.kafka.common.security.scram.ScramLoginModule",
    "SCRAM-SHA-512": "org.apache.kafka.common.security.scram.ScramLoginModule",
}


@dataclass(frozen=True)
class Broker:
    """Kafka connection settings for SASL authentication over TLS.

    ``connector`` is the Spark data source name, and ``options`` are passed to it unchanged.
    """

    servers: str
    username: str
    password: str = field(repr=False)
    mechanism: str = "PLAIN"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connector: str = "kafka"

    def connection_options(self) -> dict[str, str]:
        if self.mechanism not in _LOGIN_MODULES:
            raise ValueError(
                f"The SASL mechanism must be one of {list(_LOGIN_MODULES)}."
            )
        jaas_config = (
            f"{_LOGIN_MODULES[self.mechanism]} required "
            f"username={_quote_jaas_value(self.username)} password={_quote_jaas_value(self.password)};"
        )
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.security.protocol": "SASL_SSL",
            "kafka.sasl.mechanism": self.mechanism,
            "kafka.sasl.jaas.config": jaas_config,
            **self.options,
        }


@dataclass(frozen=True)
class BrokerTopic:
    """A Kafka topic. ``batch_messages`` limits the number of messages per micro-batch."""

    broker: Broker
    name: str
    batch_messages: int | None = None

    def subscribe(
        self,
        spark: SparkSession,
        checkpoint: str,
        start: StartingOffset = StartingOffset.EARLIEST,
    ) -> DataFrame:
        """Read the topic as a stream. The connector checkpoints its own starting offsets."""
        num_cores = spark.sparkContext.defaultParallelism
        options = {
            "subscribe": self.name,
            "startingOffsets": start.value,
            "maxOffsetsPerTrigger": str(
                self.batch_messages or _BATCH_MESSAGES_PER_CORE * num_cores
            ),
            # Allow a skewed topic partition to be split across several tasks.
            "minPartitions": str(num_cores),
            **self.broker.connection_options(),
        }
        records_df = (
            spark.readStream.format(self.broker.connector).options(**options).load()
        )
        since_epoch = F.expr("INTERVAL 1 MICROSECOND") * F.unix_micros("timestamp")
        return records_df.select(
            F.col("partition").cast("long").alias("msg_partition"),
            F.col("offset").alias("msg_offset"),
            (F.expr("TIMESTAMP_NTZ '1970-01-01'") + since_epoch).alias("msg_time"),
            "value",
        )


def _quote_jaas_value(value: str) -> str:
    return '"' + value.replace("\\", "\\\\").replace('"', '\\"') + '"'
