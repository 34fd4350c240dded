"""Hubs backed by native Spark writers: a table or a Kafka-protocol endpoint. See ``clients`` for a third kind.

Events are sent without a partition key, so events with the same source key may land in different hub partitions.
"""

import re
from dataclasses import replace
from datetime import UTC, datetime
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    map_entries,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from logmirror.errors import JobRefused
from logmirror.operators.batch_packing import BatchStats
from logmirror.operators.events import EventConfig
from logmirror.schemas import (
    EVENT_FIELDS,
    GROUP_PARTITION_KEYS,
    HEADERS_TYPE,
    MAX_PACKET_BYTES,
    PARTITION_KEYS,
    RECORD_FIELDS,
    TABLES,
)
from logmirror.sinks.folders import Folder, allocate_ids, to_path_segment
from logmirror.sinks.retry import RetryPolicy
from logmirror.sinks.tables import AppendTable

SENDER_FIELDS = "job_name string, group_id string, batch_id bigint"
HUB_SCHEMA = (
    f"{TABLES['hub_deliveries']}, job_name string, packet_id bigint, nbytes bigint"
)
QUARANTINE_SCHEMA = (
    f"{SENDER_FIELDS}, {RECORD_FIELDS}, reason string, record_key binary, record_value binary, "
    f"headers {HEADERS_TYPE}, created_at timestamp, arrived_at timestamp, nbytes bigint, {EVENT_FIELDS}"
)

# The separator between a connection string and a hub name, and the port and SASL login of the Kafka-protocol endpoint.
ENTITY_PATH = ";EntityPath="
ENDPOINT_PORT = 9093
ENDPOINT_USER = "$ConnectionString"
LOGIN_MODULE = "org.apache.kafka.common.security.plain.PlainLoginModule"

REQUEST_TIMEOUT_MS = 60_000

# Upper bounds on the Kafka producer's framing overhead for a single-record batch, and for each record header.
RECORD_OVERHEAD_BYTES = 96
HEADER_OVERHEAD_BYTES = 10

# A row's id within a write combines its index in the task (the low 33 bits of monotonically_increasing_id)
# with the task's partition id.
ROWS_PER_TASK = 1 << 33
TASKS_PER_WRITE = 1 << 21


class Hub(Protocol):
    """A sink for batches of events. ``send`` blocks until every event is accepted."""

    takes_packets: bool
    """Whether events must have a ``packet_id`` column."""

    def send(self, events: DataFrame, stats: BatchStats) -> None: ...


def hub_connection_string(connection: Column | str, hub_name: Column | str) -> Column:
    """The connection string of one hub: that of its namespace, followed by its name."""
    return concat(connection, lit(ENTITY_PATH), hub_name)


class TableHub:
    """A hub backed by an append-only table under ``hubs_folder``. As with any hub, sends cannot be rolled back.

    The table has all columns of ``hub_deliveries``, so every audit can read it. It acts as a single hub partition.
    """

    takes_packets = True

    def __init__(
        self,
        hubs_folder: Folder,
        name: str,
        retry: RetryPolicy = RetryPolicy(),
        folder_per: str | None = None,
    ):
        self.name = name
        self.retry = retry
        self.table = AppendTable(
            hubs_folder / f"name-{to_path_segment(name)}", HUB_SCHEMA, folder_per
        )
        self._ids = hubs_folder / "_delivery-ids"

    def send(self, events: DataFrame, stats: BatchStats) -> None:
        sorted_events = events.sortWithinPartitions(
            *PARTITION_KEYS, "group_id", "src_offset", "packet_id"
        )
        first_id = allocate_ids(self._ids, stats.n_events * TASKS_PER_WRITE)
        row_id = (
            monotonically_increasing_id() % ROWS_PER_TASK * TASKS_PER_WRITE
            + spark_partition_id()
        )
        metadata_columns = {
            "delivery_id": row_id + first_id,
            "send_id": xxhash64(lit(first_id), *GROUP_PARTITION_KEYS, "packet_id"),
            "hub_name": lit(self.name),
            "hub_partition": lit(0),
            "enqueued_at": lit(datetime.now(UTC)),
        }
        self.retry.run(self.table.write, sorted_events.withColumns(metadata_columns))

    def read(self) -> DataFrame:
        return self.table.read()


class EndpointHub:
    """A live hub written to through Spark's Kafka sink. The producer batches events itself, so no shuffle is needed."""

    takes_packets = False
    sink_format = "kafka"

    def __init__(
        self,
        connection: str,
        name: str,
        max_bytes: int = MAX_PACKET_BYTES,
        retry: RetryPolicy = RetryPolicy(),
    ):
        host_match = re.search(
            r"(?:^|;)\s*Endpoint=\w+://([^/:;]+)", connection, re.IGNORECASE
        )
        if not host_match:
            raise JobRefused(
                "bad_arguments", "the hub's connection string names no endpoint"
            )
        password = f"{connection}{ENTITY_PATH}{name}".replace("\\", "\\\\").replace(
            '"', '\\"'
        )
        delivery_timeout_ms = (
            int(1_000 * sum(retry.waits())) + (retry.retries + 2) * REQUEST_TIMEOUT_MS
        )
        self.options = {
            "topic": name,
            "kafka.bootstrap.servers": f"{host_match[1]}:{ENDPOINT_PORT}",
            "kafka.security.protocol": "SASL_SSL",
            "kafka.sasl.mechanism": "PLAIN",
            "kafka.sasl.jaas.config": f'{LOGIN_MODULE} required username="{ENDPOINT_USER}" password="{password}";',
            "kafka.acks": "all",
            "kafka.batch.size": str(max_bytes),
            "kafka.max.request.size": str(max_bytes),
            "kafka.max.in.flight.requests.per.connection": "1",
            "kafka.retries": str(retry.retries),
            "kafka.retry.backoff.ms": str(int(1_000 * retry.first_wait)),
            "kafka.retry.backoff.max.ms": str(int(1_000 * retry.longest_wait)),
            "kafka.request.timeout.ms": str(REQUEST_TIMEOUT_MS),
            "kafka.delivery.timeout.ms": str(delivery_timeout_ms),
        }

    @staticmethod
    def sizing(config: EventConfig) -> EventConfig:
        """Return ``config`` with the producer's framing overhead, so the producer never receives an oversized event."""
        return replace(
            config,
            overhead=max(config.overhead, RECORD_OVERHEAD_BYTES),
            property_overhead=HEADER_OVERHEAD_BYTES,
        )

    def send(self, events: DataFrame, stats: BatchStats) -> None:
        headers = transform(
            map_entries("properties"),
            lambda entry: struct(
                entry["key"].alias("key"), entry["value"].cast("binary").alias("value")
            ),
        )
        messages = events.select(col("body").alias("value"), headers.alias("headers"))
        messages.write.format(self.sink_format).options(**self.options).mode(
            "append"
        ).save()
