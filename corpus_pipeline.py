"""Turn raw documents into packed training sequences: filter, deduplicate lines and documents, mix, and pack.

Each stage consumes the previous stage's output, and all but the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from logmirror.llm.corpus import WORD_PATTERN, read_corpus, restore_input_columns
from logmirror.llm.jaccard_join import drop_similar_documents
from logmirror.llm.jobs import (
    MIX_SCALE,
    PACKING_TOKENIZER,
    rotating_weights,
    training_labels,
)
from logmirror.llm.line_dedup import remove_repeated_lines
from logmirror.llm.mixing import mix_sources
from logmirror.llm.pretokens import tokenizer_file
from logmirror.llm.quality import fit_quality_model, filter_by_quality
from logmirror.llm.sequence_packing import pack_documents
from logmirror.sinks.folders import run_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels in ``sf_dir`` and drop the documents it rejects."""
    return filter_by_quality(
        docs, fit_quality_model(docs, training_labels(spark, sf_dir))
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and recompute ``n_chars`` for the affected documents.

    Documents that lose all their words are dropped. Documents that had no words to begin with are kept.
    """
    deduped = remove_repeated_lines(
        docs.select("doc_id", "text", struct("*").alias("original"))
    )
    is_unchanged = size("removed_lines") == 0
    updated = col("original").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated = updated.withField(
            "n_chars",
            when(is_unchanged, col("original.n_chars")).otherwise(length("text")),
        )
    return restore_input_columns(
        deduped.filter(is_unchanged | col("text").rlike(WORD_PATTERN)).select(
            updated.alias("row")
        )
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each group of near-duplicates."""
    return drop_similar_documents(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. A document appears once for each time it is sampled."""
    return mix_sources(docs, rotating_weights, scale=MIX_SCALE)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and return each chunk with its token IDs and its position in a 2,048-token sequence."""
    return pack_documents(docs, tokenizer_file(PACKING_TOKENIZER))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("ngram_jaccard_join", dedup_documents),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in ``sf_dir``. Each stage's output is written to shared storage and read back."""
    run_dir = run_folder(spark)
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = run_dir.store(name, stage(spark, docs, sf_dir))
    return docs
