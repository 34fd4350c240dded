"""Pack documents into training sequences, splitting only those that exceed the sequence length.

Documents are tokenized once and their pieces are persisted. A single bin-packing problem is solved for the whole corpus
from the histogram of piece lengths, which has at most one row per length (see ``bin_plan``). Each piece is then
assigned a sequence and offset based on its length and its rank among pieces of that length.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    spark_partition_id,
    struct,
)

from logmirror.functions.aggregates import total
from logmirror.llm.arrays import (
    Texts,
    lengths_to_offsets,
    span_indices,
    ranges,
    slice_batches,
)
from logmirror.llm.bin_plan import PlacementRun, plan_bins
from logmirror.llm.corpus import utf8
from logmirror.llm.pretokens import (
    ID_BYTES,
    PRETOKEN_SLICE_BYTES,
    Encoder,
    SharedEncoder,
)
from logmirror.operators.joins import Lookup
from logmirror.session import materialize
from logmirror.sinks.folders import run_folder

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary, rank_in_task bigint"


def _token_ids(
    encoder: Encoder, texts: Texts, eos_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize ``texts``, appending ``eos_id`` to each, and return the concatenated ids and per-text token counts."""
    pretokens, offsets = encoder.cut(texts)
    dict_array = pretokens.dictionary_encode()
    encoded = Texts.of(encoder.encode(dict_array.dictionary).take(dict_array.indices))
    token_offsets = encoded.offsets[offsets] // ID_BYTES
    return (
        np.insert(encoded.data.view("<u4"), token_offsets[1:], eos_id),
        np.diff(token_offsets) + 1,
    )


def _split_into_pieces(
    documents: DataFrame, tokenizer_path: str, capacity: int, eos_id: int
) -> DataFrame:
    encoder = SharedEncoder(documents.sparkSession, tokenizer_path)

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_counts = np.zeros(capacity + 1, np.int64)
        for rows, texts in slice_batches(batches, PRETOKEN_SLICE_BYTES):
            ids, n_tokens = _token_ids(encoder.in_worker(), texts, eos_id)
            n_pieces = -(-n_tokens // capacity)
            doc_index = span_indices(n_pieces)
            piece_index = ranges(0, n_pieces)
            end = (
                n_tokens[doc_index] - (n_pieces[doc_index] - 1 - piece_index) * capacity
            )
            length = np.minimum(end, capacity)
            length_counts = np.bincount(length, minlength=capacity + 1)
            rank = np.empty_like(length)
            rank[np.argsort(length, kind="stable")] = ranges(
                running_counts, length_counts
            )
            running_counts += length_counts
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"].take(doc_index),
                    "piece": piece_index.astype(np.int32),
                    "start": end - length,
                    "length": length,
                    "ids": Texts(
                        ids.view(np.uint8), lengths_to_offsets(length) * ID_BYTES
                    ).to_arrow(),
                    "rank_in_task": rank,
                }
            )

    texts = documents.select(col("doc_id").cast("bigint"), utf8("text").alias("text"))
    return texts.mapInArrow(tokenize_and_split, PIECE_SCHEMA).withColumn(
        "task", spark_partition_id()
    )


def pack_documents(
    documents: DataFrame, tokenizer_path: str, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Pack all document tokens into sequences of at most ``capacity`` tokens, using as few as the planner can find.

    Each document's tokens are followed by ``eos_id``, so a null or empty text yields only that token. Only documents
    longer than ``capacity`` are split: the first piece holds the remainder and all others are full. Input rows are not
    deduplicated, a null ``doc_id`` stays null, and other columns are not read.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (token offset in the document), ``length``,
    ``ids`` (little-endian unsigned 32-bit integers), ``sequence_id`` (from 0) and ``offset`` (contiguous from 0).
    """
    spark = documents.sparkSession
    pieces = run_folder(spark).store(
        "pieces", _split_into_pieces(documents, tokenizer_path, capacity, eos_id)
    )

    task_window = Window.partitionBy("length").orderBy("task")
    counts = pieces.groupBy("length", "task").count()
    counts = materialize(
        counts.withColumn(
            "ranks_before", F.sum("count").over(task_window) - col("count")
        )
    )
    histogram = dict(counts.groupBy("length").agg(total("count")).collect())
    plan = np.array(plan_bins(histogram, capacity), np.int64).reshape(
        -1, len(PlacementRun._fields)
    )
    runs = spark.createDataFrame(pa.table(list(plan.T), names=PlacementRun._fields))

    ranked = Lookup(counts.drop("count"), ["length", "task"]).join(pieces)
    rank_in_run = col("ranks_before") + col("rank_in_task") - col("first_rank")
    assigned = ranked.join(broadcast(runs), "length").filter(
        (rank_in_run >= 0) & (rank_in_run < col("n_items"))
    )
    return assigned.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids",
        (col("first_bin") + call_function("div", rank_in_run, col("per_bin"))).alias(
            "sequence_id"
        ),
        (col("first_offset") + rank_in_run % col("per_bin") * col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate :func:`pack_documents` output by sequence into ``ids`` and per-piece ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return pieces.groupBy("sequence_id").agg(
        aggregate(
            sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )
