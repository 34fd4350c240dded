"""Exact substring deduplication: remove all long repeated byte strings using suffix arrays built column by column.

Column-wise construction scans its files once per column, so it works best on many short strings. Texts are therefore
split into fragments such that equal windows share an anchor (see ``fragments``). Fragments with a unique anchor are
filtered out, the rest are shuffled by anchor, and each task indexes its partition in collections (see
``suffix_index``). Adjacent suffixes with a long enough common prefix identify the duplicates. Identical fragments are
duplicates in their entirety and are added to a collection only once.

A skewed anchor, with too many fragments for one collection, is salted across many tasks, which only deduplicate
identical fragments. The distinct fragments are split again using longer n-grams, and finally the full window, which
resolves any remaining skew.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import groupby, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    bit_or,
    coalesce,
    col,
    collect_list,
    lit,
    octet_length,
    shiftright,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from logmirror.functions.bitmaps import bit_mask
from logmirror.llm.arrays import Texts, lengths_to_offsets, slice_batches
from logmirror.llm.corpus import evaluate_once, keyed, restore_input_columns, utf8
from logmirror.llm.fragments import Fragments, cut_fragments
from logmirror.llm.suffix_index import build_suffix_index
from logmirror.operators.joins import join_lookup
from logmirror.sinks.folders import scratch_folder

FILTER_WORDS = 1 << 21
N_SALTS = 1024
SHARED_FRAGMENT_SCHEMA = "anchor bigint, crowded boolean, periodic boolean, key bigint, start bigint, text binary"
MATCH_SCHEMA = "key bigint, start bigint, end bigint, text binary"

FragmentFn = Callable[[Texts], Fragments]


class _Fragment(NamedTuple):
    anchor: int
    crowded: bool
    periodic: bool
    key: int
    start: int
    text: bytes


def _shared_fragments(
    strings: DataFrame, fragment_fn: FragmentFn, skew_threshold: float
) -> DataFrame:
    """Return fragments with a non-unique anchor, flagged as ``crowded`` if its count exceeds ``skew_threshold``.

    Anchors are counted without the fragment bytes, and both flags are broadcast as fixed-size hashed bitmaps.
    A hash collision causes unnecessary processing of a fragment but does not affect the result.
    """

    def extract_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in slice_batches(batches):
            frags = fragment_fn(texts)
            yield pa.record_batch(
                {"anchor": np.append(frags.anchors, frags.anchors[frags.periodic])}
            )

    counts = (
        strings.select("text")
        .mapInArrow(extract_anchors, "anchor bigint")
        .groupBy("anchor")
        .count()
    )
    word = shiftright("anchor", 6).bitwiseAND(FILTER_WORDS - 1)
    bit = bit_mask(col("anchor"))
    skewed_bit = when(col("count") > skew_threshold, bit).otherwise(0)
    bitmaps = (
        counts.filter(col("count") > 1)
        .groupBy(word)
        .agg(bit_or(bit), bit_or(skewed_bit))
        .toArrow()
    )
    bitmaps_bc = strings.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in bitmaps.columns]
    )

    def extract_shared_fragments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filters = np.zeros((2, FILTER_WORDS), np.int64)
        filters[:, bitmaps_bc.value[0]] = bitmaps_bc.value[1:]
        for rows, texts in slice_batches(batches):
            frags = fragment_fn(texts)
            is_shared, is_skewed = (
                filters[:, frags.anchors >> 6 & FILTER_WORDS - 1]
                >> (frags.anchors & 63)
                & 1
                == 1
            )
            frags = Fragments(*(column[is_shared] for column in frags))
            row_indices = np.searchsorted(texts.offsets, frags.starts, "right") - 1
            spans = zip(frags.starts.tolist(), frags.lengths.tolist())
            data = np.frombuffer(
                b"".join(texts.data[start : start + length] for start, length in spans),
                np.uint8,
            )
            yield pa.record_batch(
                {
                    "anchor": frags.anchors,
                    "crowded": is_skewed[is_shared],
                    "periodic": frags.periodic,
                    "key": rows["key"].take(row_indices),
                    "start": rows["start"].to_numpy()[row_indices]
                    + frags.starts
                    - texts.offsets[row_indices],
                    "text": Texts(data, lengths_to_offsets(frags.lengths)).to_arrow(),
                }
            )

    return strings.mapInArrow(extract_shared_fragments, SHARED_FRAGMENT_SCHEMA)


def _find_repeated_spans(
    collection: list[_Fragment], min_length: int, spill_uri: str
) -> Iterator[tuple]:
    """Yield the span covered by repeated windows in each fragment. Its windows all overlap, so there is at most one."""
    if not collection:
        return
    index = build_suffix_index(
        Texts.of(pa.array([fragment.text for fragment in collection])),
        min_length,
        spill_uri,
    )
    match_indices = np.flatnonzero(index.lcp >= min_length)
    repeated = np.append(match_indices - 1, match_indices)
    min_starts = np.full(len(collection), min_length, np.int32)
    max_starts = np.full(len(collection), -1, np.int32)
    np.minimum.at(min_starts, index.strings[repeated], index.starts[repeated])
    np.maximum.at(max_starts, index.strings[repeated], index.starts[repeated])
    for fragment, min_start, max_start in zip(
        collection, min_starts.tolist(), max_starts.tolist()
    ):
        if max_start >= 0:
            yield fragment.key, fragment.start + min_start, fragment.start + max_start + min_length, None


def _iter_matches(
    fragments: Iterable[_Fragment],
    min_length: int,
    collection_size: int,
    spill_uri: str,
) -> Iterator[tuple]:
    """Yield repeated spans and texts to re-split as ``MATCH_SCHEMA`` rows. Input must be sorted by anchor and text."""
    collection = []
    for _, group in groupby(fragments, attrgetter("anchor")):
        distinct, all_duplicated = [], True
        for text, copies in groupby(group, attrgetter("text")):
            first = copy = next(copies)
            for copy in copies:
                yield copy.key, copy.start, copy.start + len(text), None
            if copy is first:
                all_duplicated = False
            else:
                yield first.key, first.start, first.start + len(text), None
            if first.crowded:
                yield first.key, first.start, None, text
            else:
                distinct.append(first)
        if not all_duplicated and (len(distinct) > 1 or first.periodic):
            collection += distinct
        if len(collection) >= collection_size:
            yield from _find_repeated_spans(collection, min_length, spill_uri)
            collection = []
    yield from _find_repeated_spans(collection, min_length, spill_uri)


def _compare(
    candidates: DataFrame, min_length: int, collection_size: int, spill_uri: str
) -> DataFrame:
    def find_matches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {
                "key": pa.int64(),
                "start": pa.int64(),
                "end": pa.int64(),
                "text": pa.binary(),
            }
        )
        fragments = (
            row
            for batch in batches
            for row in map(_Fragment, *batch.to_pydict().values())
        )
        matches = _iter_matches(fragments, min_length, collection_size, spill_uri)
        while rows := list(islice(matches, 8192)):
            yield pa.record_batch(list(zip(*rows)), schema=schema)

    salt = when(col("crowded"), xxhash64("key", "start").bitwiseAND(N_SALTS - 1))
    return (
        candidates.repartition("anchor", salt)
        .sortWithinPartitions("anchor", "text")
        .mapInArrow(find_matches, MATCH_SCHEMA)
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent ``spans`` into sorted ``starts`` and ``ends`` arrays."""
    preceding_rows = (
        Window.partitionBy("key")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_start = col("reached").isNull() | (col("start") > col("reached"))
    return (
        spans.withColumn("reached", F.max("end").over(preceding_rows))
        .groupBy("key")
        .agg(
            sort_array(collect_list(when(is_start, col("start")))).alias("starts"),
            array_append(
                sort_array(collect_list(when(is_start, col("reached")))), F.max("end")
            ).alias("ends"),
        )
    )


def _remove_spans(data: Column) -> Column:
    """Return the bytes outside the merged spans. They are joined as strings, which Spark does without decoding."""
    parts = zip_with(
        array_prepend("ends", 0),
        array_append("starts", octet_length(data).cast("bigint")),
        lambda start, end: substring(
            data, (start + 1).cast("int"), (end - start).cast("int")
        ).cast("string"),
    )
    return array_join(parts, "").cast("binary")


def remove_repeated_substrings(
    documents: DataFrame,
    min_length: int = 200,
    collection_size: int = 2048,
    spill_uri: str | None = None,
) -> DataFrame:
    """Remove every substring of at least ``min_length`` bytes that occurs more than once in the corpus.

    Texts are compared as UTF-8 bytes, and null is treated as empty. A match may overlap itself but never spans
    documents. All occurrences are removed, so duplicate texts of at least ``min_length`` bytes become empty. Ids are
    not interpreted and may be null.

    ``collection_size`` is the number of fragments indexed together. A single anchor may account for a quarter of them.
    Index construction spills files under ``spill_uri`` (the shared folder by default), which PyArrow must be able to
    open on the executors.

    Returns every input row with ``kept`` (the remaining bytes, not necessarily valid UTF-8) and ``removed`` (the merged
    removed spans as ``start`` and ``end``). Existing columns with these names are replaced.
    """
    rows = keyed(documents)
    strings = rows.select(
        "key", lit(0).cast("bigint").alias("start"), utf8("row.text").alias("text")
    )
    gram_sizes = [max(1, min_length * percent // 100) for percent in (56, 88, 100)]
    levels = [
        *((gram, collection_size // 4 + 1) for gram in gram_sizes),
        (min_length, float("inf")),
    ]
    with scratch_folder(documents.sparkSession) as scratch:
        spans = []
        for level, (gram, skew_threshold) in enumerate(levels):
            fragment_fn = partial(
                cut_fragments,
                window=min_length,
                gram=gram,
                most_windows=min_length - gram_sizes[0] + 1,
            )
            candidates = _shared_fragments(strings, fragment_fn, skew_threshold)
            matches = _compare(
                candidates, min_length, collection_size, spill_uri or scratch.uri
            )
            stored_matches = scratch.store(f"level-{level}", matches)
            spans.append(stored_matches.filter(col("end").isNotNull()).drop("text"))
            strings = stored_matches.filter(col("end").isNull()).drop("end")
            if strings.isEmpty():
                break
        rows = join_lookup(
            rows, _merge_spans(reduce(DataFrame.union, spans)), ["key"], "left"
        )

    rows = rows.withColumns(
        {name: coalesce(name, array()) for name in ("starts", "ends")}
    )
    removed = zip_with(
        "starts",
        "ends",
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    return restore_input_columns(
        rows, kept=evaluate_once(utf8("row.text"), _remove_spans), removed=removed
    )
