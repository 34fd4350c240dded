"""Exact deduplication as a stateful streaming query in pure Spark SQL.

Keyed state is stored in RocksDB and never expires. For each digest it stores the id and locator (file and row index)
of the first document seen, called the holder, but not its text. A document with a known digest is fetched along with
the holder and the two are compared byte for byte, so results are correct even with hash collisions.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    desc,
    first,
    length,
    lit,
    pmod,
    replace,
    sha2,
    struct,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from logmirror.functions.clock import ceil_div
from logmirror.llm.corpus import WHITESPACE, null_to_empty
from logmirror.operators.joins import Lookup, join_lookup
from logmirror.session import materialize
from logmirror.sinks.folders import Folder, scratch_folder
from logmirror.sources.tables import build_file_filter
from logmirror.streaming.runner import StreamJob

STATE_SETTINGS = {
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "rocksdb.changelogCheckpointing.enabled": "true",
    "rocksdb.boundedMemoryUsage": "true",
    "rocksdb.maxMemoryUsageMB": "256",
    "rocksdb.trackTotalNumberOfRows": "false",
    "rocksdb.allowFAllocate": "false",
}
MAX_COMPARED_PER_TASK = 64
LOCATOR_COLUMNS = ["file", "position"]
FINGERPRINT_SCHEMA = (
    "doc_id bigint, file string, position bigint, n_chars int, digest string"
)
LEDGER_SCHEMA = f"{FINGERPRINT_SCHEMA}, holder struct<file: string, position: bigint>, differing_text string"


def without_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace from ``text``."""
    return reduce(lambda acc, char: replace(acc, lit(char)), WHITESPACE, text)


def sha256(text: Column) -> Column:
    return sha2(text, 256)


def _located(documents: DataFrame) -> DataFrame:
    file = col("_metadata.file_path").alias("file")
    position = col("_metadata.row_index").alias("position")
    return documents.select(file, position, struct("*").alias("row"))


class ExactDeduplicator(StreamJob):
    """Streams the Parquet table at ``path`` and groups documents with identical text.

    Texts are compared after applying ``normalize``, with null treated as empty. Every stored row is a document,
    including repeated rows and rows without an id. Files may be added to the table but not modified. State and results
    are stored in ``folder``, so later runs with the same folder read only new files.
    """

    output_mode = "update"

    def __init__(
        self,
        folder: Folder,
        path: str,
        normalize: Callable[[Column], Column] = without_whitespace,
        digest: Callable[[Column], Column] = sha256,
    ):
        super().__init__(folder)
        self.spark = folder.spark
        self.path = path.rstrip("/")
        self.digest = digest
        self._normalized = normalize(null_to_empty("row.text"))
        self._schema = self.spark.read.parquet(path).schema
        self._ledger = folder / "ledger"
        self._ledger.create()

    def catch_up(self) -> None:
        """Deduplicate all currently available files, blocking until done."""
        self._fingerprint(availableNow=True).awaitTermination()
        self.drain(self._fingerprints())

    def follow(self) -> list[StreamingQuery]:
        """Deduplicate files as they arrive, until the returned queries are stopped."""
        return [
            self._fingerprint(processingTime=f"{self.interval_ms} milliseconds"),
            self.start(self._fingerprints()),
        ]

    def _fingerprint(self, **trigger) -> StreamingQuery:
        """Stream document fingerprints to a narrow table that the stateful query can cheaply read twice."""
        parent, _, name = self.path.rpartition("/")
        reader = self.spark.readStream.schema(self._schema).option(
            "maxFileAge", "36500d"
        )
        # The file stream source only accepts a single file through a glob, hence the braces.
        documents = reader.parquet(f"{parent}/{{{name}}}")
        fingerprints = _located(documents).select(
            col("row.doc_id").cast("bigint").alias("doc_id"),
            *LOCATOR_COLUMNS,
            length(null_to_empty("row.text")).alias("n_chars"),
            self.digest(self._normalized).alias("digest"),
        )
        writer = fingerprints.writeStream.option(
            "checkpointLocation", (self.folder / "files_read").path
        )
        return writer.trigger(**trigger).start(
            (self.folder / "fingerprints").path, format="parquet"
        )

    def _fingerprints(self) -> DataFrame:
        """Stream the fingerprint table in a separate session so state store settings do not affect other jobs."""
        session = self.spark.newSession()
        state_conf = {
            f"spark.sql.streaming.stateStore.{name}": value
            for name, value in STATE_SETTINGS.items()
        }
        base_conf = {
            name: value
            for name, value in self.spark.conf.getAll.items()
            if session.conf.isModifiable(name)
        }
        for name, value in (base_conf | state_conf).items():
            session.conf.set(name, value)
        return session.readStream.schema(FINGERPRINT_SCHEMA).parquet(
            (self.folder / "fingerprints").path
        )

    def select(self, fingerprints: DataFrame) -> DataFrame:
        """Return one row per document in the micro-batch, plus one state row per digest in it."""
        first_seen = F.min(
            struct("batch_time", -col("n_chars"), "doc_id", *LOCATOR_COLUMNS)
        )
        timestamped = fingerprints.withColumn("batch_time", current_timestamp())
        state = timestamped.groupBy("digest").agg(
            first_seen.alias("first"), count("*").alias("n_seen")
        )
        holders = state.select(
            "digest", struct("first.file", "first.position").alias("holder"), "n_seen"
        )
        return fingerprints.unionByName(holders, allowMissingColumns=True)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_folder(self.spark) as scratch, (
            self._ledger / f"batch={batch_id}"
        ).drafted() as staging:
            batch_df = scratch.store("batch", batch)
            locator = struct(*LOCATOR_COLUMNS)
            new_docs = batch_df.filter(col("n_seen").isNull()).drop("holder", "n_seen")
            duplicate_digests = batch_df.filter(col("n_seen") > 1).select(
                "digest", "holder", "n_seen"
            )
            new_docs = scratch.store(
                "arrivals", Lookup(duplicate_digests, ["digest"]).join(new_docs, "left")
            )
            collisions = self._compare(new_docs.filter(col("holder") != locator))
            verified = join_lookup(new_docs, collisions, LOCATOR_COLUMNS, "left")
            verified.withColumn("holder", coalesce("holder", locator)).drop(
                "n_seen"
            ).write.parquet(staging.path)

    def _compare(self, matches: DataFrame) -> DataFrame:
        """Return the locator and normalized text of ``matches`` that differ from their holder, salting large groups."""
        salt = pmod(
            xxhash64(*LOCATOR_COLUMNS), ceil_div(col("n_seen"), MAX_COMPARED_PER_TASK)
        )
        matches = matches.select(
            "digest", salt.alias("part"), "holder", *LOCATOR_COLUMNS
        )
        holders = (
            matches.select("digest", "part", "holder.*")
            .distinct()
            .withColumn("is_holder", lit(True))
        )
        locators = materialize(
            matches.drop("holder")
            .withColumn("is_holder", lit(False))
            .unionByName(holders)
        )
        documents = Lookup(locators, LOCATOR_COLUMNS).pick(
            self._documents().filter(build_file_filter(locators))
        )
        normalized = documents.withColumn("text", self._normalized).drop("row")
        holder_first = Window.partitionBy("digest", "part").orderBy(desc("is_holder"))
        compared = normalized.withColumn(
            "differs", col("text") != first("text").over(holder_first)
        )
        return compared.filter("differs").select(
            *LOCATOR_COLUMNS, col("text").alias("differing_text")
        )

    def _documents(self) -> DataFrame:
        return _located(self.spark.read.schema(self._schema).parquet(self.path))

    def decisions(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and the locator per processed document.

        Exactly one row per group is kept: the one with the most code points before normalization. Ties are broken by
        smallest id (nulls last), then by file and row position.
        """
        ledger = self.spark.read.schema(LEDGER_SCHEMA).parquet(self._ledger.path)
        members = ledger.withColumn("group", struct("holder", "differing_text"))
        sort_key = struct(
            -col("n_chars"), col("doc_id").isNull(), "doc_id", *LOCATOR_COLUMNS
        )
        groups = members.groupBy("group").agg(
            F.min(sort_key).alias("best"), count("*").alias("group_size")
        )
        members = join_lookup(
            members, groups.filter(col("group_size") > 1), ["group"], "left"
        )
        best = coalesce("best", sort_key)
        return members.select(
            "doc_id",
            best["doc_id"].alias("keep_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
            (best == sort_key).alias("kept"),
            "digest",
            *LOCATOR_COLUMNS,
        )

    def kept_documents(self) -> DataFrame:
        """Return the deduplicated documents with all their original columns."""
        kept_locators = self.decisions().filter("kept").select(LOCATOR_COLUMNS)
        return join_lookup(
            self._documents(), kept_locators, LOCATOR_COLUMNS, "left_semi"
        ).select("row.*")
