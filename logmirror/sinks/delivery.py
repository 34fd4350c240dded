"""Deliver a batch of events: apply the job's error policy, quarantine undeliverable events, pack and send the rest."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    equal_null,
    isnotnull,
    isnull,
    lit,
    octet_length,
    struct,
    when,
)

from logmirror.errors import UndeliverableRecord
from logmirror.functions.aggregates import total
from logmirror.functions.bitmaps import count_offsets
from logmirror.operators.batch_packing import ROW_TAG, BatchStats, in_packets
from logmirror.operators.events import SET_ASIDE, EventConfig, Policy, to_events
from logmirror.operators.joins import apply_bloom_filter
from logmirror.operators.records import build_offset_bitmaps
from logmirror.schemas import (
    GROUP_PARTITION_KEYS,
    GROUP_RECORD_KEYS,
    OFFSET_FIRST_KEYS,
    PARTITION_FIELDS,
    RECORD_KEYS,
)
from logmirror.session import cached, materialize, run_concurrently
from logmirror.sinks.folders import Folder, scratch_folder
from logmirror.sinks.hubs import Hub
from logmirror.sinks.tables import AppendTable

SOURCE_COLUMNS = ("record_key", "record_value", "headers", "created_at", "arrived_at")
LEDGER_FIELDS = (
    f"group_id string, {PARTITION_FIELDS}, from_offset bigint, until_offset bigint, n_records bigint, "
    "n_events bigint, n_bytes bigint, n_set_aside bigint"
)


class OutgoingBatch(NamedTuple):
    """A batch's events to send and to quarantine, plus ``sizes``, a cheap view of each one's size and rejection reason."""

    sizes: DataFrame
    sendable: DataFrame
    set_aside: DataFrame


class Ledger(NamedTuple):
    """Summary of a batch: persisted ``rows``, one per group and partition, and their totals."""

    rows: DataFrame
    n_rows: int
    n_fatal: int
    n_set_aside: int
    shape: BatchStats


@dataclass(frozen=True)
class Sender:
    """Converts a job's records to events and sends them in batches, tagged with the job name and group id."""

    hub: Hub
    quarantine: AppendTable
    job_name: str
    group_id: str = ""
    rules: EventConfig = EventConfig()
    policy: Policy = SET_ASIDE

    def send_records(self, records: DataFrame, batch_id: int = 0) -> None:
        """Deduplicate log records and send them as a single batch, outside any streaming query."""
        with scratch_folder(records.sparkSession) as scratch:
            batch = self.outgoing_once(records, batch_id)
            self.deliver(batch, self.ledger(batch, scratch))

    @contextmanager
    def outgoing(self, records: DataFrame, batch_id: int) -> Iterator[OutgoingBatch]:
        """Yield a batch with one event per micro-batch row from ``tag_rows``, cached so the adapter runs only once."""
        with cached(self._events(records, batch_id)) as events:
            yield OutgoingBatch(
                events,
                events.filter(isnull("reason")),
                events.filter(self.policy.says("quarantine")),
            )

    def outgoing_once(self, records: DataFrame, batch_id: int) -> OutgoingBatch:
        """Build a deduplicated batch from input of any size. Payloads are not cached, so each write rescans the input.

        A pass over a narrow projection collects sizes and finds the few duplicated records. Only those are shuffled
        for deduplication.
        """
        events = self._events(records, batch_id)
        dedup_keys = [*OFFSET_FIRST_KEYS, "group_id"]
        sizes = materialize(
            events.groupBy(*GROUP_RECORD_KEYS, ROW_TAG, "nbytes", "reason").count()
        )
        duplicates = sizes.filter(col("count") > 1)
        unique_events, possible_duplicates = (
            self._events(
                apply_bloom_filter(records, duplicates, RECORD_KEYS, how), batch_id
            ).filter(isnull("reason"))
            for how in ("left_anti", "left_semi")
        )
        quarantined = events.filter(self.policy.says("quarantine")).dropDuplicates(
            dedup_keys
        )
        return OutgoingBatch(
            sizes,
            unique_events.union(possible_duplicates.dropDuplicates(dedup_keys)),
            quarantined,
        )

    def _events(self, records: DataFrame, batch_id: int) -> DataFrame:
        """Convert ``records`` to events. Their ``group_id`` column, if present, overrides the sender's.

        Only undeliverable events retain their ``source`` record, and their body is nulled if it equals the record value.
        """
        is_undeliverable = isnotnull("reason")
        payload_columns = {
            "source": when(is_undeliverable, struct(*SOURCE_COLUMNS)),
            "body": when(
                ~(is_undeliverable & equal_null("body", "record_value")), col("body")
            ),
        }
        defaults = {
            "job_name": lit(self.job_name),
            "group_id": lit(self.group_id),
            "batch_id": lit(batch_id).cast("bigint"),
            ROW_TAG: lit(0).cast("bigint"),
        }
        events = (
            to_events(records, self.rules)
            .withColumns(payload_columns)
            .drop(*SOURCE_COLUMNS)
        )
        return events.withColumns(
            {
                name: value
                for name, value in defaults.items()
                if name not in records.columns
            }
        )

    def ledger(self, batch: OutgoingBatch, scratch: Folder) -> Ledger:
        """Summarize a batch's offset range and event outcomes per group and partition.

        ``n_events`` and ``n_bytes`` cover sendable events. ``densest_rows`` is the maximum row count per 64-offset word.
        """
        is_sendable = isnull("reason")
        counts = {
            "n_events": count_if(is_sendable),
            "n_bytes": total(when(is_sendable, col("nbytes"))),
            "n_set_aside": count_if(self.policy.says("quarantine")),
            "n_fatal": count_if(self.policy.says("fail")),
        }
        bitmaps = build_offset_bitmaps(
            batch.sizes,
            GROUP_PARTITION_KEYS,
            F.min("src_offset").alias("lowest"),
            F.max("src_offset").alias("highest"),
            F.count("*").alias("n_rows"),
            *(count.alias(name) for name, count in counts.items()),
        )
        summary = bitmaps.groupBy(GROUP_PARTITION_KEYS).agg(
            F.min("lowest").alias("from_offset"),
            (F.max("highest") + 1).alias("until_offset"),
            count_offsets("bits").alias("n_records"),
            *(F.sum(name).alias(name) for name in counts),
            F.max("n_rows").alias("densest_rows"),
        )
        name_bytes = octet_length(concat("group_id", "topic"))
        metrics = [
            F.count("*"),
            *map(F.sum, ("n_fatal", "n_set_aside", "n_events")),
            *map(F.max, ("n_events", "n_bytes", "densest_rows", name_bytes)),
        ]
        observation = Observation()
        aliased_metrics = (
            metric.alias(f"figure_{index}") for index, metric in enumerate(metrics)
        )
        stored_summary = scratch.store(
            "ledger", summary.observe(observation, *aliased_metrics)
        )
        n_rows, n_fatal, n_quarantined, *stats = (
            value or 0 for _, value in sorted(observation.get.items())
        )
        return Ledger(
            stored_summary, n_rows, n_fatal, n_quarantined, BatchStats(*stats)
        )

    def deliver(self, batch: OutgoingBatch, ledger: Ledger) -> None:
        """Send a batch, given its ledger. If the policy marks any event as fatal, raise before sending anything."""
        if ledger.n_fatal:
            fatal_events = batch.sizes.filter(self.policy.says("fail")).select(
                "reason", *RECORD_KEYS, "nbytes"
            )
            raise UndeliverableRecord(*fatal_events.orderBy(RECORD_KEYS).first())
        writes = []
        if ledger.shape.n_events:
            writes.append(partial(self._send, batch, ledger.shape))
        if ledger.n_set_aside:
            writes.append(
                partial(self.quarantine.write, batch.set_aside.select("*", "source.*"))
            )
        run_concurrently(ledger.rows.sparkSession, writes)

    def _send(self, batch: OutgoingBatch, stats: BatchStats) -> None:
        sendable = batch.sendable.drop("reason", "source")
        if self.hub.takes_packets:
            with in_packets(
                sendable,
                batch.sizes.filter(isnull("reason")),
                stats,
                self.rules.max_bytes,
            ) as packed:
                self.hub.send(packed, stats)
        else:
            self.hub.send(sendable, stats)
