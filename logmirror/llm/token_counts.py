"""Count tokens using a two-tier map-side lookup.

The first tier is a compact broadcast hash table of the corpus's most frequent pre-tokens and their token counts.
Misses are encoded through the second tier, a per-worker cache. There is no text shuffle or distributed group-by on
pre-tokens: the frequent ones are found by merging one fixed-size summary from each task.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from logmirror.llm.arrays import Texts, list_array, slice_batches, span_sums
from logmirror.llm.corpus import n_summary_tasks, utf8
from logmirror.llm.pretokens import (
    CACHE_BYTES,
    ID_BYTES,
    PRETOKEN_SLICE_BYTES,
    Encoder,
    SharedEncoder,
)

MAX_PRETOKEN_BYTES = 32
MERGED_AT_ONCE = 16
SUMMARY_SCHEMA = "pretokens array<binary>, counts array<bigint>"


class LengthTable(NamedTuple):
    """An open-addressing hash table from pre-tokens to token counts (load factor <= 0.25). Hits are verified bytewise."""

    slots: np.ndarray
    pretokens: pa.BinaryArray
    lengths: np.ndarray

    @classmethod
    def of(cls, pretokens: pa.BinaryArray, lengths: np.ndarray) -> "LengthTable":
        slots = np.full(4 << len(pretokens).bit_length(), -1, np.int32)
        entries = np.arange(len(pretokens))
        probe_slots = _hash_slots(pretokens, len(slots))
        while len(entries):
            free = slots[probe_slots] < 0
            slots[probe_slots[free]] = entries[free]
            collided = slots[probe_slots] != entries
            entries = entries[collided]
            probe_slots = (probe_slots[collided] + 1) % len(slots)
        return cls(slots, pretokens, lengths.astype(np.uint16))

    def look_up(self, pretokens: pa.BinaryArray) -> np.ndarray:
        """Return the token count of each pre-token, or -1 if it is not in the table."""
        token_counts = np.full(len(pretokens), -1, np.int64)
        pending = np.arange(len(pretokens))
        probe_slots = _hash_slots(pretokens, len(self.slots))
        while len(pending):
            occupied = self.slots[probe_slots] >= 0
            pending = pending[occupied]
            probe_slots = probe_slots[occupied]
            entries = self.slots[probe_slots]
            hit = pc.equal(
                pretokens.take(pending), self.pretokens.take(entries)
            ).to_numpy(zero_copy_only=False)
            token_counts[pending[hit]] = self.lengths[entries[hit]]
            pending = pending[~hit]
            probe_slots = (probe_slots[~hit] + 1) % len(self.slots)
        return token_counts


def _hash_slots(pretokens: pa.BinaryArray, n_slots: int) -> np.ndarray:
    return (Texts.of(pretokens).hashes() % np.uint64(n_slots)).astype(np.int64)


def _encoded_lengths(encoder: Encoder, pretokens: pa.BinaryArray) -> np.ndarray:
    return Texts.of(encoder.encode(pretokens)).lengths // ID_BYTES


def _summarize(
    partial_counts: Iterable[tuple[pa.Array, pa.Array]], size: int
) -> pa.RecordBatch:
    """Aggregate ``partial_counts`` into one row of the approximate top ``size`` pre-tokens, using bounded memory."""
    schema = pa.schema({"pretokens": pa.binary(), "counts": pa.int64()})

    def get_top_k(table: pa.Table, k: int) -> pa.Table:
        sums = table.group_by("pretokens", use_threads=False).aggregate(
            [("counts", "sum")]
        )
        order = np.argsort(-sums["counts_sum"].to_numpy(), kind="stable")[:k]
        return pa.table([sums["pretokens"], sums["counts_sum"]], schema=schema).take(
            order
        )

    candidates = schema.empty_table()
    for counts in partial_counts:
        candidates = pa.concat_tables(
            [candidates, pa.table(list(counts), schema=schema)]
        )
        if len(candidates) > 8 * size:
            candidates = get_top_k(candidates, 2 * size)
    candidates = get_top_k(candidates, size)
    lists = [
        list_array(column.combine_chunks(), np.array([0, len(candidates)]))
        for column in candidates.columns
    ]
    return pa.record_batch(lists, names=schema.names)


def _merge_summaries(summaries: Iterable[pa.RecordBatch], size: int) -> pa.RecordBatch:
    return _summarize(
        (
            (summary["pretokens"].flatten(), summary["counts"].flatten())
            for summary in summaries
        ),
        size,
    )


def frequent_pretokens(
    texts: DataFrame, encoder: SharedEncoder, size: int
) -> pa.BinaryArray:
    """Return the approximate top ``size`` short pre-tokens in ``texts`` by tree-aggregating per-task summaries."""

    def count_pretokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[pa.Array, pa.Array]]:
        for _, batch_texts in slice_batches(batches, PRETOKEN_SLICE_BYTES):
            counts = encoder.in_worker().cut(batch_texts)[0].value_counts()
            yield counts.filter(
                pc.less_equal(
                    pc.binary_length(counts.field("values")), MAX_PRETOKEN_BYTES
                )
            ).flatten()

    n_tasks = n_summary_tasks(texts.sparkSession, texts.count())
    summaries = texts.coalesce(n_tasks).mapInArrow(
        lambda batches: [_summarize(count_pretokens(batches), size)], SUMMARY_SCHEMA
    )
    while n_tasks > MERGED_AT_ONCE:
        n_tasks = -(-n_tasks // MERGED_AT_ONCE)
        summaries = summaries.repartition(n_tasks).mapInArrow(
            lambda batches: [_merge_summaries(batches, size)], SUMMARY_SCHEMA
        )
    return _merge_summaries(summaries.toArrow().to_batches(), size)[
        "pretokens"
    ].flatten()


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    table_size: int = 1 << 16,
    cache_bytes: int = CACHE_BYTES,
) -> DataFrame:
    """Count tokens per document, matching the tokenizer's library without BOS, EOS or other added tokens.

    Returns one row per input row, including duplicates: ``doc_id`` (nulls preserved), ``n_bytes`` (UTF-8 length) and
    ``n_tokens``. Null text is treated as empty and has no tokens. Other columns are not read. ``table_size`` limits the
    broadcast table, at about 60 bytes per entry; neither it nor ``cache_bytes`` affects the counts.
    """
    spark = documents.sparkSession
    texts = documents.select(col("doc_id").cast("bigint"), utf8("text").alias("text"))
    encoder = SharedEncoder(spark, tokenizer_path, cache_bytes)
    top_pretokens = frequent_pretokens(texts.select("text"), encoder, table_size)
    lookup_table = LengthTable.of(
        top_pretokens, _encoded_lengths(encoder.in_worker(), top_pretokens)
    )
    broadcast_table = spark.sparkContext.broadcast(tuple(lookup_table))

    def count_partition_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        table = LengthTable(*broadcast_table.value)
        worker_encoder = encoder.in_worker()
        for rows, batch_texts in slice_batches(batches, PRETOKEN_SLICE_BYTES):
            pretokens, offsets = worker_encoder.cut(batch_texts)
            dict_encoded = pretokens.dictionary_encode()
            lengths = table.look_up(dict_encoded.dictionary)
            misses = np.flatnonzero(lengths < 0)
            lengths[misses] = _encoded_lengths(
                worker_encoder, dict_encoded.dictionary.take(misses)
            )
            n_tokens = span_sums(lengths[dict_encoded.indices.to_numpy()], offsets)
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "n_bytes": batch_texts.lengths,
                    "n_tokens": n_tokens,
                }
            )

    return texts.mapInArrow(
        count_partition_tokens, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )
