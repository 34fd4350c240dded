"""Per-event gzip compression. Spark has no built-in for it, so bodies are passed to Python in Arrow batches.

A body can expand to a thousand times its size, so bodies are decompressed in chunks, never a whole batch at once.
"""

import hashlib
import zlib
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, substring
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructType

GZIP_LEVEL = 6
GZIP_MAGIC = b"\x1f\x8b"
GZIP_WINDOW = 16 + zlib.MAX_WBITS
CHUNK_BYTES = 4 << 20
MAX_CHUNK_BYTES = 2**31 - 1
DIGEST_SCHEMA = (
    StructType()
    .add("nbytes", LongType())
    .add("md5", StringType())
    .add("sha256", BinaryType())
)
CHUNK_SCHEMA = (
    StructType()
    .add("number", IntegerType())
    .add("bytes", BinaryType())
    .add("of", DIGEST_SCHEMA)
)


def _deflate(body: bytes | None) -> bytes | None:
    return None if body is None else zlib.compress(body, GZIP_LEVEL, GZIP_WINDOW)


def _decompress_chunks(body: bytes, chunk_bytes: int = CHUNK_BYTES) -> Iterator[bytes]:
    """Decompress all members of a gzip file, yielding one or more chunks. Corrupt input raises ``zlib.error``."""
    chunk = b""
    while True:
        decompressor = zlib.decompressobj(GZIP_WINDOW)
        while not decompressor.eof:
            if len(chunk) == chunk_bytes:
                yield chunk
                chunk = b""
            decompressed = decompressor.decompress(body, chunk_bytes - len(chunk))
            if not (decompressed or decompressor.eof):
                raise zlib.error("the body is cut short")
            chunk = chunk + decompressed
            body = decompressor.unconsumed_tail
        if not (body := decompressor.unused_data.lstrip(b"\0")):
            yield chunk
            return


def _digest(body: bytes | None) -> tuple[int, str, bytes] | None:
    nbytes = 0
    md5 = hashlib.md5()
    sha256 = hashlib.sha256()
    try:
        for chunk in _decompress_chunks(body or b""):
            nbytes += len(chunk)
            md5.update(chunk)
            sha256.update(chunk)
    except zlib.error:
        return None
    return nbytes, md5.hexdigest(), sha256.digest()


def _map_bodies(
    func: Callable[[bytes | None], object],
    bodies: pa.Array,
    dtype: pa.DataType = pa.binary(),
) -> pa.Array:
    return pa.array(
        [func(body) for body in bodies.to_numpy(zero_copy_only=False)], dtype
    )


@arrow_udf(BinaryType())
def gzip_bytes(bodies: pa.Array) -> pa.Array:
    """Compress each body as a separate gzip file. The header has no timestamp, so the output is deterministic."""
    return _map_bodies(_deflate, bodies)


@arrow_udf(LongType())
def gzip_length(bodies: pa.Array) -> pa.Array:
    """Return the length of the :func:`gzip_bytes` output without transferring the bytes back to the JVM."""
    return pc.binary_length(_map_bodies(_deflate, bodies)).cast(pa.int64())


@arrow_udf(DIGEST_SCHEMA)
def gunzip_digest(bodies: pa.Array) -> pa.Array:
    """Return each body's decompressed length and hashes, or null if it fails gzip format, checksum or length checks."""
    return _map_bodies(_digest, bodies, to_arrow_type(DIGEST_SCHEMA))


def gunzip_rows(df: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Replace ``body`` with its decompressed content, one row per ``chunk``. Rows with invalid gzip are dropped.

    Each chunk has a zero-based ``number``, up to ``chunk_bytes`` of ``bytes``, and the full content's digest in ``of``.
    """

    def decompress_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def build_batch(batch: pa.RecordBatch, buffer: list[tuple]) -> pa.RecordBatch:
            indices, chunks = zip(*buffer)
            return (
                batch.drop_columns("body")
                .take(list(indices))
                .append_column("chunk", pa.array(chunks, chunk_type))
            )

        chunk_type = to_arrow_type(CHUNK_SCHEMA)
        for batch in batches:
            buffer, buffered_bytes = [], 0
            for row_idx, body in enumerate(
                batch["body"].to_numpy(zero_copy_only=False)
            ):
                for i, chunk in enumerate(
                    _decompress_chunks(body, chunk_bytes)
                    if (digest := _digest(body))
                    else ()
                ):
                    buffer.append((row_idx, (i, chunk, digest)))
                    buffered_bytes += len(chunk)
                    if buffered_bytes >= CHUNK_BYTES:
                        yield build_batch(batch, buffer)
                        buffer, buffered_bytes = [], 0
            if buffer:
                yield build_batch(batch, buffer)

    return df.mapInArrow(
        decompress_batches, df.drop("body").schema.add("chunk", CHUNK_SCHEMA)
    )


@arrow_udf(StructType().add("body", BinaryType()).add("content", BinaryType()))
def gzip_round_trip(bodies: pa.Array) -> pa.Array:
    """Return each compressed ``body`` and its decompressed ``content``. With two UDFs, Spark would compress twice."""
    compressed = _map_bodies(_deflate, bodies)
    decompressed = _map_bodies(
        lambda body: body and zlib.decompress(body, GZIP_WINDOW), compressed
    )
    return pa.StructArray.from_arrays([compressed, decompressed], ["body", "content"])


def has_gzip_magic(body: Column | str) -> Column:
    """Check whether ``body`` starts with the two gzip magic bytes."""
    return substring(body, 1, len(GZIP_MAGIC)) == lit(GZIP_MAGIC)
