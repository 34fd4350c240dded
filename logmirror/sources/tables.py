"""Readers for the input tables, each stored as ``NAME.parquet`` (a file or a directory) in one data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from logmirror.schemas import TABLES
from logmirror.session import SizeThresholds


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def build_file_filter(files_df: DataFrame) -> Column:
    """Build a predicate matching rows whose ``file`` (``_metadata.file_path``) appears in ``files_df``.

    Spark uses it to prune its own file listing, which is at least as long as this list, and opens no other files.
    """
    return col("file").isin(
        [row.file for row in files_df.select("file").distinct().collect()]
    )


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return how many bytes of a stored table the cluster can hold in one batch."""
    return (
        SizeThresholds.of(spark).batch_bytes_per_core
        * spark.sparkContext.defaultParallelism
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int | None = None,
    n_copies: int = 1,
) -> DataFrame:
    """Stream a table's files, oldest first. By default, a batch is sized so ``n_copies`` of it fit in the cluster."""
    # By default Spark skips new files that are a week older than the rest, which can happen with restored files.
    reader = spark.readStream.schema(TABLES[name]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader.option(
            "maxBytesPerTrigger", max(1, get_max_batch_bytes(spark) // n_copies)
        )
    # A file stream only accepts a single file through a glob, hence the braces.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
