"""Exact Jaccard similarity join on word shingles, using prefix filtering with token combinations.

Shingles are ordered by document frequency. Each rare shingle in a document's prefix is indexed individually, while
frequent shingles are indexed in combinations (see ``shingles``). Candidate pairs that share a signature and pass the
positional and length filters are verified against the original words.

Only connected components are needed, so a cluster of near-duplicates is never expanded into all of its pairs. The
first pass compares each document with one hub document per signature. The second pass checks the remaining candidate
pairs whose documents are still in different components.
"""

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
)

from logmirror.llm.arrays import Texts, list_array, lengths_to_offsets, slice_batches
from logmirror.llm.components import (
    connected_components,
    with_component,
    with_component_id,
    with_first_occurrence,
)
from logmirror.llm.corpus import keyed, n_summary_tasks, restore_input_columns, utf8
from logmirror.llm.pairs import join_pair_texts
from logmirror.llm.shingles import SimilarityConfig
from logmirror.operators.joins import (
    Lookup,
    no_broadcast,
    salted_join,
    apply_bloom_filter,
)
from logmirror.session import materialize
from logmirror.sinks.folders import Folder, scratch_folder

MAX_COUNTER_BITS = 23
COUNTERS_PER_DOCUMENT = 256
N_SLABS = 1024
SIGNATURE_SCHEMA = (
    "key bigint, doc_id bigint, size bigint, n_rare bigint, fingerprint binary, "
    "signature array<bigint>, reach array<bigint>"
)


def _count_shingles(
    texts: DataFrame, config: SimilarityConfig, counter_bits: int, n_tasks: int
) -> np.ndarray:
    """Estimate each shingle's document frequency across the corpus, using ``2 ** counter_bits`` hash buckets."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(1 << counter_bits, np.uint32)
        for _, batch_texts in slice_batches(batches):
            tokens = np.concatenate(list(config.token_sets(batch_texts)))
            np.add.at(
                counters,
                (tokens >> np.uint64(64 - counter_bits)).view(np.int64),
                np.uint32(1),
            )
        slabs = Texts(
            counters.view(np.uint8),
            np.arange(N_SLABS + 1) * (counters.nbytes // N_SLABS),
        )
        yield pa.record_batch(
            {"slab": np.arange(N_SLABS), "counters": slabs.to_arrow()}
        )

    def merge_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(int)
        for batch in batches:
            for slab, counters in zip(batch["slab"].to_pylist(), batch["counters"]):
                sums[slab] += np.frombuffer(counters.as_buffer(), np.uint32)
        if sums:
            yield pa.record_batch(
                {
                    "slab": list(sums),
                    "counters": [counts.tobytes() for counts in sums.values()],
                }
            )

    schema = "slab bigint, counters binary"
    partial_counts = (
        texts.select("text").coalesce(n_tasks).mapInArrow(count_partition, schema)
    )
    slabs = (
        partial_counts.repartition("slab")
        .mapInArrow(merge_counts, schema)
        .toArrow()
        .sort_by("slab")
    )
    return np.resize(
        Texts.of(slabs["counters"].combine_chunks()).data.view(np.uint32),
        1 << counter_bits,
    )


def _compute_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return one ``SIGNATURE_SCHEMA`` row per document.

    Counter collisions make the frequency order approximate, which can slow the join but never loses a match.
    """
    n_documents = texts.count()
    counter_bits = min(
        MAX_COUNTER_BITS, (N_SLABS + n_documents * COUNTERS_PER_DOCUMENT).bit_length()
    )
    counts = _count_shingles(
        texts, config, counter_bits, n_summary_tasks(texts.sparkSession, n_documents)
    )
    median_count = float(np.median(counts))
    min_count = int(counts.min())
    frequency_threshold = median_count - min_count + 6 * median_count**0.5 + 8
    counts_bc = texts.sparkSession.sparkContext.broadcast(
        np.minimum(counts - min_count, 0xFFFF).astype(np.uint16)
    )

    def build_row(tokens: np.ndarray) -> tuple:
        frequency = counts_bc.value[
            (tokens >> np.uint64(64 - counter_bits)).view(np.int64)
        ]
        n_rare = np.count_nonzero(frequency < frequency_threshold)
        fingerprint = hashlib.sha256(tokens).digest()[:16] if len(tokens) else None
        sorted_tokens = tokens[np.argsort(frequency, kind="stable")]
        return (
            len(tokens),
            n_rare,
            fingerprint,
            *config.signatures(sorted_tokens, n_rare),
        )

    def compute_partition_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, batch_texts in slice_batches(batches):
            sizes, n_rare, fingerprints, signatures, max_overlaps = zip(
                *map(build_row, config.token_sets(batch_texts))
            )
            offsets = lengths_to_offsets(list(map(len, signatures)))
            yield pa.record_batch(
                {
                    "key": rows["key"],
                    "doc_id": rows["doc_id"],
                    "size": np.array(sizes),
                    "n_rare": np.array(n_rare),
                    "fingerprint": pa.array(fingerprints, pa.binary()),
                    "signature": list_array(
                        np.concatenate(signatures).view(np.int64), offsets
                    ),
                    "reach": list_array(np.concatenate(max_overlaps), offsets),
                }
            )

    return texts.mapInArrow(compute_partition_signatures, SIGNATURE_SCHEMA)


def _build_inverted_index(distinct_sets: DataFrame, scratch: Folder) -> DataFrame:
    """Build an index with one row per document and signature, pruning nearly all signatures that occur only once."""
    postings = distinct_sets.select(
        "key", "size", "n_rare", inline(arrays_zip("signature", "reach"))
    )
    shared_signatures = postings.groupBy("signature").count().filter(col("count") > 1)
    return scratch.store(
        "entries", apply_bloom_filter(postings, shared_signatures, ["signature"])
    )


def _passes_positional_filter(config: SimilarityConfig) -> Column:
    """Return the positional filter condition for a posting and its ``partner``.

    ``reach`` never exceeds ``size``, so this also acts as the length filter.
    """
    max_overlap = least("reach", "partner.reach")
    return max_overlap * (100 + config.percent) >= config.percent * (
        col("size") + col("partner.size")
    )


def _distinct_pairs(joined: DataFrame) -> DataFrame:
    pair_cols = greatest("key", "partner.key").alias("key"), least(
        "key", "partner.key"
    ).alias("other")
    return joined.select(*pair_cols).distinct()


def _hub_pairs(postings: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Pair each document with the hub of each of its signatures: the document with the fewest rare shingles."""
    hub = F.min(struct("n_rare", "key", "size", "reach"))
    hubs = postings.groupBy("signature").agg(
        hub.alias("partner"), count("*").alias("n_holders")
    )
    joined = salted_join(postings, hubs.filter(col("n_holders") > 1), ["signature"])
    return _distinct_pairs(
        joined.filter(
            (col("key") != col("partner.key")) & _passes_positional_filter(config)
        )
    )


def _cross_component_pairs(
    postings: DataFrame, config: SimilarityConfig, scratch: Folder
) -> DataFrame:
    """Return candidate pairs that share a signature but belong to different components.

    A signature's largest component is never joined with itself.
    """
    component_counts = postings.groupBy("signature", "component").count()
    spanning_signatures = component_counts.groupBy("signature").agg(
        F.max(struct("count", "component"))["component"].alias("largest"),
        count("*").alias("n_components"),
    )
    spanning_signatures = materialize(
        spanning_signatures.filter(col("n_components") > 1).drop("n_components")
    )
    postings = scratch.store(
        "open_entries", Lookup(spanning_signatures, ["signature"]).pick(postings)
    )
    in_largest = col("component") == col("largest")
    partner = struct("key", "size", "reach", "component").alias("partner")
    joined = salted_join(
        postings,
        postings.filter(~in_largest).select("signature", partner),
        ["signature"],
    )
    is_canonical_pair = in_largest | (col("component") < col("partner.component"))
    return _distinct_pairs(
        joined.filter(is_canonical_pair & _passes_positional_filter(config))
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the candidate ``pairs`` that meet the similarity threshold."""
    if pairs.isEmpty():
        return pairs

    def filter_similar(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = lru_cache(4)(config.shingles)
        for batch in batches:
            text_pairs = zip(batch["text"], batch["other_text"])
            is_similar = [
                config.links(shingles(left.as_py()), shingles(right.as_py()))
                for left, right in text_pairs
            ]
            yield batch.select(["key", "other"]).filter(
                pa.array(is_similar, pa.bool_())
            )

    return materialize(
        join_pair_texts(pairs, texts).mapInArrow(
            filter_similar, "key bigint, other bigint"
        )
    )


def _cluster_documents(rows: DataFrame, config: SimilarityConfig) -> DataFrame:
    texts = rows.select(
        "key",
        col("row.doc_id").cast("bigint").alias("doc_id"),
        utf8("row.text").alias("text"),
    )
    with scratch_folder(rows.sparkSession) as scratch:
        signatures = with_first_occurrence(
            scratch.store("signed", _compute_signatures(texts, config)), col("key")
        )
        postings = _build_inverted_index(
            signatures.filter(col("key") == col("first")), scratch
        )
        hub_pairs = materialize(_hub_pairs(postings, config))
        components = connected_components(_verify_pairs(hub_pairs, texts, config))

        pairs = _cross_component_pairs(
            with_component(postings, components), config, scratch
        )
        edges = _verify_pairs(
            materialize(
                pairs.join(no_broadcast(hub_pairs), ["key", "other"], "left_anti")
            ),
            texts,
            config,
        )
        if not edges.isEmpty():
            components = connected_components(edges.union(components.table))
        members = with_component(
            signatures.select("key", "doc_id", "size", "first"), components, "first"
        )
        return with_component_id(members, "doc_id")


def group_similar_documents(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster documents into connected components, linking pairs with a Jaccard similarity >= ``config.percent``.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the cluster's smallest id; null only
    if all of its ids are null) and ``kept``, which is true for one row per cluster. Texts that are null or have no
    words never match. Duplicate input rows are clustered like any other duplicates. Other columns are not read.
    """
    clusters = _cluster_documents(keyed(documents.select("doc_id", "text")), config)
    return clusters.select(
        "doc_id", col("size").alias("n_shingles"), "component_id", "kept"
    )


def drop_similar_documents(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Drop near-duplicates, returning the rows kept by :func:`group_similar_documents` with all input columns."""
    rows = keyed(documents)
    duplicate_keys = materialize(
        _cluster_documents(rows, config).filter("NOT kept").select("key")
    )
    return restore_input_columns(Lookup(duplicate_keys, ["key"]).omit(rows))
