"""License notice detection using MinHash LSH, implemented in pure Spark SQL.

Each text is split into overlapping windows, and a MinHash is computed for each window and band. A document becomes a
candidate for a notice when one of its windows collides with that notice in any band. Candidates are then verified
against the original words: a notice matches if the document contains enough of its shingles. The notices are
broadcast, so only candidates are shuffled.

Each band is a single MinHash value. Retrieval has to work at the low Jaccard similarity between a short notice and a
longer window, which would require thousands of multi-value bands, and a single shingle is already selective.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_min,
    array_size,
    broadcast,
    col,
    collect_list,
    concat_ws,
    explode,
    get,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftleft,
    struct,
    transform,
    when,
)

from logmirror.llm.corpus import keyed, null_to_empty
from logmirror.llm.license_notices import NOTICES
from logmirror.operators.joins import Lookup
from logmirror.session import materialize


@dataclass(frozen=True)
class ScanConfig:
    """Matching and recall settings for the license scan.

    Attributes:
        shingle_words: number of words per shingle. Every notice must have at least this many words.
        containment: minimum fraction of a notice's distinct shingles that a document must contain.
        window: number of shingles per window.
        stride: number of shingles between the starts of consecutive windows.
        miss_rate: maximum false negative rate, i.e. the probability that a matching notice collides in no band.
    """

    shingle_words: int = 3
    containment: float = 0.8
    window: int = 12
    stride: int = 10
    miss_rate: float = 1e-4

    def __post_init__(self):
        if not (
            0 < self.stride < self.window
            and 0 < self.containment <= 1
            and 0 < self.miss_rate < 1
        ):
            raise ValueError(
                "windows must overlap, and containment and miss_rate must lie between 0 and 1"
            )

    def bands_for(self, n_shingles: int) -> int:
        """Return the number of bands needed to stay within ``miss_rate`` for a notice with ``n_shingles`` shingles.

        Each notice shingle in the document falls in some window, and has the minimum hash in the union of that window
        and the notice with probability at least ``1 / (n_shingles + window - 1)``. Only one shingle can be the
        notice's minimum, so these probabilities add up regardless of where the shingles occur in the text.
        """
        collision_probability = max(1, self.containment * n_shingles) / (
            n_shingles + self.window - 1
        )
        return math.ceil(math.log(self.miss_rate) / math.log1p(-collision_probability))


def _words(text: Column | str) -> Column:
    return regexp_extract_all(lower(null_to_empty(text)), lit(r"[\p{L}\p{N}]+"), 0)


def _shingle_at(start: Column, config: ScanConfig) -> list[Column]:
    """Return the elements of the ``words`` column that form the shingle at ``start``. Out-of-range ones are null."""
    return [get("words", start + offset) for offset in range(config.shingle_words)]


def _shingle_starts(config: ScanConfig, stride: int = 1) -> Column:
    last_start = F.size("words") - config.shingle_words
    return when(last_start >= 0, sequence(lit(0), last_start, lit(stride)))


def _shingles(config: ScanConfig) -> Column:
    return transform(
        _shingle_starts(config),
        lambda start: concat_ws(" ", *_shingle_at(start, config)),
    )


def _permute_hash(shingle_hash: Column) -> Column:
    """Rehash a shingle with the band's ``seed`` column to simulate a MinHash permutation."""
    return F.hash(shingle_hash.bitwiseXOR(col("seed")))


def _lsh_bucket(minhash: Column) -> Column:
    return (shiftleft(minhash.cast("bigint"), 32) + col("band")).alias("bucket")


def _notice_buckets(
    notices: DataFrame, n_bands: Sequence[int], config: ScanConfig
) -> DataFrame:
    hashes = transform(
        _shingle_starts(config), lambda start: F.hash(*_shingle_at(start, config))
    )
    bands = explode(sequence(lit(1), lit(n_bands)[col("notice_id")]))
    banded = notices.select(
        "notice_id", hashes.alias("hashes"), bands.alias("band")
    ).withColumn("seed", F.hash("band"))
    return banded.select(
        "notice_id", _lsh_bucket(array_min(transform("hashes", _permute_hash)))
    )


def _window_buckets(texts: DataFrame, n_bands: int, config: ScanConfig) -> DataFrame:
    """Return one LSH bucket row per window and band. The rows exist only inside one whole-stage codegen loop."""
    windows = texts.select(
        "key", "words", explode(_shingle_starts(config, config.stride)).alias("start")
    )
    hashes = array(
        *(
            F.hash(*_shingle_at(col("start") + offset, config))
            for offset in range(config.window)
        )
    )
    # Make the bands depend on the hashes, so the hashes are computed once per window rather than once per band.
    bands = when(F.size("hashes") > 0, sequence(lit(1), lit(n_bands)))
    banded = windows.select("key", hashes.alias("hashes")).select(
        "*", explode(bands).alias("band")
    )
    minhash = least(
        *(_permute_hash(get("hashes", offset)) for offset in range(config.window))
    )
    return banded.withColumn("seed", F.hash("band")).select("key", _lsh_bucket(minhash))


def scan_licenses(
    documents: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    config: ScanConfig = ScanConfig(),
) -> DataFrame:
    """Find the license notices in each document. ``notices`` maps each license name to its notice texts.

    Words are lowercased runs of letters and digits, so punctuation and line breaks are ignored. Returns one row per
    input row and matched notice: ``doc_id``, ``license``, ``notice`` and ``containment``. Texts that are null, empty
    or too short never match. Duplicate rows are reported separately, a null ``doc_id`` stays null, and other columns
    are not read.
    """
    entries = [
        (name, text) for name, notice_texts in notices.items() for text in notice_texts
    ]
    notice_rows = [(notice_id, *entry) for notice_id, entry in enumerate(entries)]
    structs = array(*(struct(*map(lit, row)) for row in notice_rows))
    notice_df = (
        documents.sparkSession.range(1)
        .select(inline(structs))
        .toDF("notice_id", "license", "notice")
    )
    notice_df = notice_df.withColumn("words", _words("notice")).withColumn(
        "wanted", array_distinct(_shingles(config))
    )
    shingle_counts = [
        size
        for _, size in sorted(
            notice_df.select("notice_id", array_size("wanted")).collect()
        )
    ]
    if not all(shingle_counts):
        raise ValueError(f"every notice needs at least {config.shingle_words} words")
    n_bands = [config.bands_for(size) for size in shingle_counts]

    texts = keyed(documents).select("key", "row.doc_id", "row.text")
    windows = _window_buckets(
        texts.withColumn("words", _words("text")), max(n_bands), config
    )
    collisions = windows.join(
        broadcast(_notice_buckets(notice_df, n_bands, config)), "bucket"
    )
    candidates = collisions.select("key", "notice_id").distinct()
    candidates = materialize(
        candidates.groupBy("key").agg(collect_list("notice_id").alias("notice_ids"))
    )

    candidate_docs = (
        Lookup(candidates, ["key"]).pick(texts).withColumn("words", _words("text"))
    )
    candidate_docs = candidate_docs.select(
        "doc_id", "notice_ids", _shingles(config).alias("held")
    )
    pairs = candidate_docs.select("*", explode("notice_ids").alias("notice_id")).join(
        broadcast(notice_df), "notice_id"
    )
    containment = F.size(array_intersect("held", "wanted")) / F.size("wanted")
    scored = pairs.select(
        "doc_id", "license", "notice", containment.alias("containment")
    )
    return scored.filter(col("containment") >= config.containment)
