"""Tests for reading broker topics through a fake Kafka connector. No connection is made."""

from __future__ import annotations

import json
from datetime import UTC, datetime

import pytest
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader
from pyspark.sql.types import StringType

from shopmill.lake import Lake
from shopmill.sources.broker import Broker, BrokerTopic
from shopmill.sources.topics import StartingOffset
from shopmill.streaming.consumer import MessageLog
from shopmill.tables import ORDERS

# Dummy server and credentials, used only in tests.
BROKER = Broker("broker.example:9092", "reader", 'se"cr\\et', connector="echo")


def test_connection_options_use_sasl_ssl():
    options = BROKER.connection_options()
    assert options["kafka.security.protocol"] == "SASL_SSL"
    expected_jaas = (
        'PlainLoginModule required username="reader" password="se\\"cr\\\\et";'
    )
    assert options["kafka.sasl.jaas.config"].endswith(expected_jaas)


def test_repr_omits_password():
    assert "password" not in repr(BrokerTopic(BROKER, "orders"))


def test_rejects_unknown_sasl_mechanism():
    with pytest.raises(ValueError, match="SCRAM"):
        Broker("broker.example:9092", "", "", "NONE").connection_options()


@pytest.mark.parametrize("start", StartingOffset)
def test_message_log_consumes_broker_records(spark, tmp_path, start):
    class EchoReader(SimpleDataSourceStreamReader):
        """Stream reader that emits one record with the subscription options in its payload."""

        def __init__(self, options):
            self.payload = json.dumps({"order_id": "O1", "options": options}).encode()

        def initialOffset(self):
            return {"next": 0}

        def read(self, offset):
            record = (3, 2**40, datetime(2025, 3, 9, 2, 30, 0, 1, UTC), self.payload)
            return iter([record][offset["next"] :]), {"next": 1}

    class EchoConnector(DataSource):
        @classmethod
        def name(cls):
            return BROKER.connector

        def schema(self):
            return "partition int, offset long, timestamp timestamp, value binary"

        def simpleStreamReader(self, schema):
            return EchoReader(dict(self.options))

    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    session.dataSource.register(EchoConnector)
    topics = {"orders": BrokerTopic(BROKER, "shop.orders", batch_messages=500)}
    table = ORDERS.widened(options=StringType())
    message_log = MessageLog(Lake(session, str(tmp_path)), table, topics, start)
    query = message_log.start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()

    [row] = message_log.read().collect()
    assert row[:4] == (3, 2**40, datetime(2025, 3, 9, 2, 30, 0, 1), "O1")
    options = json.loads(row.options)
    assert BROKER.connection_options().items() <= options.items()
    assert options["subscribe"] == "shop.orders"
    assert (options["startingoffsets"], options["maxoffsetspertrigger"]) == (
        start.value,
        "500",
    )
