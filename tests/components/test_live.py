"""Tests for live mirrors, using a Python data source as a fake Kafka connector. Addresses are dummy values."""

import json
import uuid
from datetime import datetime

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from logmirror import cli
from logmirror.sinks.hubs import EndpointHub
from logmirror.sources import brokers
from tests.support import make_isolated_session, write_tables

MESSAGE_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int, "
    "headers array<struct<key:string,value:binary>>"
)
JOB = {
    "batch_duration": "100ms",
    "hub_conn": "Endpoint=sb://hubs.invalid/",
    "hub_name": "hub",
    "topics": "a,b",
    "broker_list": "log.invalid:9092",
    "zookeeper": "keeper.invalid:2181",
    "group_id": "group",
    "adapter_name": "tagged",
    "settings_name": "secure",
}
SSL_SETTINGS = [
    {"settings_name": "secure", "setting": "security.protocol", "setting_value": "SSL"}
]


@pytest.fixture
def connected(spark, monkeypatch, tmp_path):
    """Return a Spark session with a fake Kafka source and hub sink.

    The source emits one message per topic, whose value is the configured security protocol. The sink writes each
    message to a JSON file in ``tmp_path``.
    """

    class FakeKafkaReader(SimpleDataSourceStreamReader):
        def __init__(self, options):
            value = options["kafka.security.protocol"].encode()
            topics = options["subscribe"].split(",")
            self.messages = [
                (b"k", value, topic, 2, 40, datetime(2025, 3, 3), 0, [("h", b"")])
                for topic in topics
            ]

        def initialOffset(self):
            return {"read": 0}

        def read(self, start):
            return iter(self.messages[start["read"] :]), {"read": len(self.messages)}

        def readBetweenOffsets(self, start, end):
            return iter(self.messages[start["read"] : end["read"]])

    class FakeHubWriter(DataSourceWriter):
        def __init__(self, options):
            self.address = f"{options['kafka.bootstrap.servers']}/{options['topic']}"

        def write(self, messages):
            for message in messages:
                headers = {name: value.decode() for name, value in message.headers}
                received = [
                    self.address,
                    list(message.asDict()),
                    message.value.decode(),
                    headers,
                ]
                (tmp_path / f"{uuid.uuid4()}.json").write_text(json.dumps(received))
            return WriterCommitMessage()

    class FakeKafkaDataSource(DataSource):
        @classmethod
        def name(cls):
            return f"stand_in_{tmp_path.name}"

        def schema(self):
            return MESSAGE_SCHEMA

        def simpleStreamReader(self, schema):
            return FakeKafkaReader(self.options)

        def writer(self, schema, overwrite):
            return FakeHubWriter(self.options)

    monkeypatch.setattr(brokers, "SOURCE_FORMAT", FakeKafkaDataSource.name())
    monkeypatch.setattr(EndpointHub, "sink_format", FakeKafkaDataSource.name())
    session = make_isolated_session(spark, {})
    session.dataSource.register(FakeKafkaDataSource)
    return session


def test_cli_propagates_error_from_failed_mirror(connected, tmp_path, monkeypatch):
    def raise_permission_error(hub, events, shape):
        raise PermissionError("the hub refuses this sender")

    monkeypatch.setattr(EndpointHub, "send", raise_permission_error)
    monkeypatch.setattr(cli, "build_session", lambda: connected)
    data_dir = write_tables(
        tmp_path, mirror_jobs=[JOB | {"job_id": 1}], consumer_settings=SSL_SETTINGS
    )
    with pytest.raises(PermissionError):
        cli.main(
            ["submitted", "--data-dir", data_dir, "--work-dir", str(tmp_path / "work")]
        )
