"""Deduplicate a stream's records against all earlier batches, with no time limit."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, shiftright, xxhash64
from pyspark.sql.types import StructType

from logmirror.functions.bitmaps import WORD_SHIFT, contains_offset, word_index
from logmirror.operators.joins import join_lookup
from logmirror.operators.records import build_offset_bitmaps
from logmirror.schemas import STATE_BLOCK_SHIFT
from logmirror.session import materialize
from logmirror.sinks.folders import Folder
from logmirror.sinks.tables import BlockTable


class SeenOffsets:
    """Tracks a job's processed offsets per ``key_fields`` group, in a bitmap table with one bit per offset.

    A streaming ``dropDuplicates`` without a watermark would keep one state row per record indefinitely, and would
    shuffle all duplicates of a record to one task. Here 64 records share a row, and duplicates are merged before any
    shuffle. A batch reads only the offset blocks that it touches.
    """

    def __init__(self, folder: Folder, key_fields: str):
        self.keys = StructType.fromDDL(key_fields).names
        block = xxhash64(*self.keys, shiftright("word", STATE_BLOCK_SHIFT - WORD_SHIFT))
        self.table = BlockTable(
            folder, f"{key_fields}, word bigint, bits bigint", block
        )

    @contextmanager
    def admit(self, batch_df: DataFrame) -> Iterator[DataFrame]:
        """Yield the deduplicated, unseen records of ``batch_df``, and mark them as seen if the ``with`` block succeeds.

        The same records may be yielded again after a crash, so the caller's write must be idempotent per batch.
        """
        join_keys = [*self.keys, "word"]
        batch_bitmaps = materialize(build_offset_bitmaps(batch_df, self.keys))
        seen_bitmaps = (
            self.table.touched_by(batch_bitmaps)
            .groupBy(join_keys)
            .agg(bit_or("bits").alias("bits"))
        )
        joined = join_lookup(
            batch_df.withColumn("word", word_index("src_offset")),
            seen_bitmaps,
            join_keys,
            "left",
        )
        new_records = joined.filter(
            ~contains_offset(col("bits"), col("src_offset"))
        ).select(batch_df.columns)
        yield new_records.dropDuplicates(["src_offset", *self.keys])
        self.table.append(batch_bitmaps, whole_blocks=True)
