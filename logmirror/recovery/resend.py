"""Resend records that a mirror failed to deliver. Both jobs are idempotent: they skip records already in their outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, octet_length

from logmirror.audit.completeness import find_committed_undelivered
from logmirror.functions.compression import gunzip_digest
from logmirror.operators.events import EventConfig
from logmirror.operators.joins import join_lookup
from logmirror.operators.outcomes import outcomes, count_outcomes
from logmirror.operators.records import drop_tombstones
from logmirror.schemas import (
    GROUP_PARTITION_KEYS,
    GROUP_RECORD_KEYS,
    MAX_PACKET_BYTES,
    RECORD_KEYS,
)
from logmirror.session import materialize
from logmirror.sinks.delivery import Sender
from logmirror.sinks.folders import run_folder
from logmirror.sinks.hubs import QUARANTINE_SCHEMA, TableHub
from logmirror.sinks.tables import AppendTable
from logmirror.sources.tables import read_table, read_tables


def redrive_compressed(
    records: DataFrame,
    hub: TableHub,
    quarantine: AppendTable,
    max_bytes: int = MAX_PACKET_BYTES,
) -> None:
    """Gzip the ``records`` not yet in either output, send those within ``max_bytes`` to ``hub`` and quarantine the rest."""
    pending = join_lookup(
        records,
        outcomes(hub.read(), quarantine.read()).select(RECORD_KEYS),
        RECORD_KEYS,
        "left_anti",
    )
    config = EventConfig(compression="gzip", max_bytes=max_bytes)
    Sender(hub, quarantine, "redrive", rules=config).send_records(
        materialize(pending), batch_id=hub.table.n_writes()
    )


def resend_missing(
    log: DataFrame,
    deliveries: DataFrame,
    commits: DataFrame,
    hub: TableHub,
    quarantine: AppendTable,
) -> None:
    """Send committed but undelivered records to ``hub``, once per group, excluding tombstones."""
    processed = deliveries.select(GROUP_RECORD_KEYS).union(
        outcomes(hub.read(), quarantine.read()).select(GROUP_RECORD_KEYS)
    )
    missing = drop_tombstones(find_committed_undelivered(log, processed, commits))
    Sender(hub, quarantine, "repair").send_records(
        materialize(missing), batch_id=hub.table.n_writes()
    )


def oversize_redrive(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Gzip oversized records and redrive those that then fit the size limit to ``hub-gzip``.

    Returns one row per oversized record, read back from the hub if it was ``resent`` and from the quarantine otherwise.
    ``plain_bytes`` and ``plain_md5`` describe the decompressed body.
    """
    folder = run_folder(spark, work_dir)
    hub = TableHub(folder / "hubs", "hub-gzip")
    quarantine = AppendTable(folder / "too-big", QUARANTINE_SCHEMA)
    oversized = read_table(spark, data_dir, "log_records").filter(
        octet_length("record_value") > MAX_PACKET_BYTES
    )
    redrive_compressed(oversized, hub, quarantine)
    with_digests = outcomes(hub.read(), quarantine.read()).withColumn(
        "plain", gunzip_digest("body")
    )
    return with_digests.select(
        *RECORD_KEYS,
        col("plain.nbytes").alias("plain_bytes"),
        col("plain.md5").alias("plain_md5"),
        col("nbytes").alias("gzip_bytes"),
        isnull("reason").alias("resent"),
    )


def repair_missing_deliveries(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Send committed but undelivered records to ``hub-repair`` and report repair counts per group and partition.

    Of ``n_missing`` records, ``n_resent`` were sent unchanged and ``n_set_aside`` were quarantined as oversized.
    Committed offsets are not modified.
    """
    folder = run_folder(spark, work_dir)
    hub = TableHub(folder / "hubs", "hub-repair")
    quarantine = AppendTable(folder / "unrepaired", QUARANTINE_SCHEMA)
    resend_missing(
        *read_tables(
            spark, data_dir, "log_records", "hub_deliveries", "offset_commits"
        ),
        hub,
        quarantine,
    )
    return count_outcomes(
        hub.read(), quarantine.read(), GROUP_PARTITION_KEYS, repeats=False
    ).withColumnsRenamed(
        {
            "n_read": "n_missing",
            "n_delivered": "n_resent",
            "delivered_bytes": "resent_bytes",
        }
    )
