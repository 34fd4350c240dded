"""Jobs that run each corpus operator with its production settings on the tables in a data directory."""

from importlib import resources
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, octet_length, sha2, size

from logmirror.llm.corpus import read_corpus, utf8
from logmirror.llm.embedding_dedup import group_similar_vectors
from logmirror.llm.exact_dedup import ExactDeduplicator
from logmirror.llm.jaccard_join import group_similar_documents
from logmirror.llm.license_scan import scan_licenses
from logmirror.llm.line_dedup import remove_repeated_lines
from logmirror.llm.mixing import plan_mix
from logmirror.llm.pretokens import tokenizer_file
from logmirror.llm.quality import fit_quality_model, score_quality
from logmirror.llm.quota_flow import Source
from logmirror.llm.sequence_packing import pack_documents
from logmirror.llm.substring_dedup import remove_repeated_substrings
from logmirror.llm.token_counts import count_tokens
from logmirror.sinks.folders import run_folder

COUNTING_TOKENIZER = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
PACKING_TOKENIZER = "byte_bpe_50k.json"
MIX_SCALE = 1.5


def sql_definition(job: str) -> str:
    """Return the reference DuckDB query that the tests validate a job's output against."""
    return (resources.files(__package__) / "sql" / f"{job}.sql").read_text("utf-8")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the holdout split, the third excluded from training. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout split."""
    return read_corpus(spark, data_dir, "labels").filter(~is_held_out())


def rotating_weights(sources: list[Source]) -> dict[Source, int]:
    """Assign weights to the sources in order, cycling through 5, 2 and 1."""
    return dict(zip(sources, cycle((5, 2, 1))))


def exact_duplicates(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Group documents whose texts match after whitespace normalization, and mark the one to keep in each group."""
    deduplicator = ExactDeduplicator(
        run_folder(spark, work_dir), f"{data_dir}/documents.parquet"
    )
    deduplicator.catch_up()
    return deduplicator.decisions().select(
        "doc_id", "keep_id", "group_size", "kept", col("digest").alias("text_sha256")
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the license notices found in each document."""
    return scan_licenses(read_corpus(spark, data_dir))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed 4,096 tokens."""
    counts = count_tokens(
        read_corpus(spark, data_dir), tokenizer_file(COUNTING_TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on two thirds of the labels, and score every document."""
    documents = read_corpus(spark, data_dir)
    scored = score_quality(
        documents, fit_quality_model(documents, training_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences, and return each piece's position and token id checksum."""
    pieces = pack_documents(
        read_corpus(spark, data_dir), tokenizer_file(PACKING_TOKENIZER)
    )
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a source mix of 1.5 times the corpus word count, and report how many words each document contributes."""
    mix_plan = plan_mix(read_corpus(spark, data_dir), rotating_weights, scale=MIX_SCALE)
    source_draw = col("draws")[0]
    return mix_plan.select(
        "doc_id",
        "size",
        source_draw["source_size"].alias("source_size"),
        source_draw["target"].alias("target"),
        (col("size") * col("copies")).alias("taken"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and return each document's remaining text."""
    deduplicated = remove_repeated_lines(read_corpus(spark, data_dir))
    return deduplicated.select(
        "doc_id", "text", size("removed_lines").alias("n_removed"), "removed_lines"
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 200-byte substrings, and report each document's removal counts and remaining text digest."""
    deduplicated = remove_repeated_substrings(read_corpus(spark, data_dir))
    n_bytes = octet_length(utf8("text")).cast("bigint")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each label's embeddings at a cosine similarity of 0.98 or more, and report the measured recall."""
    result = group_similar_vectors(read_corpus(spark, data_dir, "embeddings"))
    return result.vectors.withColumn("audited_recall", lit(result.recall))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have a Jaccard similarity of 0.8 or more."""
    return group_similar_documents(read_corpus(spark, data_dir))
