"""Near-duplicate line removal using an exact set-similarity join, implemented in pure Spark SQL.

A line's tokens are its distinct words, sorted by ascending corpus frequency. Similar lines must share a prefix token.
Candidate pairs are pruned with the length and positional filters of PPJoin (Xiao et al., 2008) and a bitmap filter
(Sandes et al., 2020), and the remaining pairs are verified against the original words.

One earlier match is enough to mark a line as a duplicate (``settled``). Exact duplicates are therefore removed first,
and each line in a large MinHash bucket is compared with that bucket's representatives. Two known duplicates are never
joined with each other, which keeps the join linear in the size of a near-duplicate cluster.
"""

import math
from functools import reduce
from itertools import combinations
from operator import or_

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    bit_count,
    call_function,
    coalesce,
    col,
    collect_list,
    contains,
    count,
    explode,
    explode_outer,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    log2,
    min_by,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    spark_partition_id,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from logmirror.llm.components import with_first_occurrence
from logmirror.llm.corpus import WHITESPACE, evaluate_once, keyed, restore_input_columns
from logmirror.llm.pairs import join_pair_texts
from logmirror.operators.joins import (
    Lookup,
    join_lookup,
    salted_join,
    apply_bloom_filter,
)
from logmirror.session import SizeThresholds, cached, materialize
from logmirror.sinks.folders import Folder, scratch_folder

HASH_BITS = 32
MAX_COUNTER_BITS = 22
LEVELS_PER_DOUBLING = 4
LARGE_BUCKET_THRESHOLD = 8
SECOND_BITMAP_MIN_WORDS = 48
LINE_KEYS = ["key", "line_no"]
PARTNER_LINE_KEYS = ["partner_key", "partner_line_no"]
SUMMARY_COLUMNS = [*LINE_KEYS, "size", "parity", "odd_parity"]


def _split_lines(text: Column | str) -> Column:
    return split(text, "\n")


def _explode_lines(texts: DataFrame) -> DataFrame:
    return texts.select(
        "key", posexplode(_split_lines("text")).alias("line_no", "line")
    )


def _word_set(line: Column | str) -> Column:
    """Return a line's distinct words, using a much faster split on spaces when it has no other whitespace."""
    has_other_whitespace = reduce(
        or_, (contains(line, lit(char)) for char in WHITESPACE if char not in " \n")
    )
    words = when(has_other_whitespace, split(line, f"[{WHITESPACE}]")).otherwise(
        split(line, " ")
    )
    return array_except(words, array(lit("")))


def _word_hash(word: Column) -> Column:
    return F.hash(word)


def _hash_lines(texts: DataFrame) -> DataFrame:
    """Return each line's keys, two 64-bit hashes of its text, and the 32-bit ``hashes`` of its distinct words.

    Word hash collisions add work to the join but never lose a match, since each word keeps its own entry.
    """
    hashed = _explode_lines(texts).select(
        *LINE_KEYS,
        *(
            xxhash64(lit(name), "line").alias(name)
            for name in ("fingerprint", "checksum")
        ),
        transform(_word_set("line"), _word_hash).alias("hashes"),
    )
    return hashed.withColumn("has_words", F.size("hashes") > 0)


def _build_frequency_offsets(lines: DataFrame, n_counters: int) -> Column:
    """Build the array of offsets that convert a word hash to a token, indexed by the hash's low bits.

    A token stores the word's log frequency in its high bits and the hash in its low bits, so rare tokens sort first.
    Words that share a counter get their combined frequency but keep their own tokens, so bounding the table size only
    makes the order approximate.
    """
    occurrences = lines.select(explode_outer("hashes").alias("hash"))
    occurrences = occurrences.select(
        col("hash").bitwiseAND(n_counters - 1).alias("counter")
    )
    counts = (
        occurrences.union(lines.sparkSession.range(n_counters))
        .groupBy("counter")
        .count()
        .dropna()
    )
    level = floor(log2("count") * LEVELS_PER_DOUBLING)
    sorted_entries = sort_array(collect_list(shiftleft("counter", HASH_BITS) + level))
    lowest_hash = -(1 << HASH_BITS - 1)
    return counts.agg(
        transform(
            sorted_entries, lambda entry: shiftleft(entry, HASH_BITS) - lowest_hash
        )
    ).scalar()


def _parity_bitmaps() -> list[Column]:
    """Build two 64-bit XOR bitmaps in which each of a line's ``hashes`` flips the bit indexed by its low six bits.

    The first covers all hashes and the second only those with bit 6 set. The second is null for short lines, where
    the first is already sparse enough.
    """

    def flip_bit(bitmap: Column, word_hash: Column) -> Column:
        return bitmap.bitwiseXOR(
            call_function("shiftleft", lit(1).cast("bigint"), word_hash)
        )

    def flip_odd_half(bitmap: Column, word_hash: Column) -> Column:
        return call_function(
            "if", word_hash.bitwiseAND(64) > 0, flip_bit(bitmap, word_hash), bitmap
        )

    empty_bitmap = lit(0).cast("bigint")
    odd_parity = when(
        F.size("hashes") >= SECOND_BITMAP_MIN_WORDS,
        aggregate("hashes", empty_bitmap, flip_odd_half),
    )
    return [
        aggregate("hashes", empty_bitmap, flip_bit).alias("parity"),
        odd_parity.alias("odd_parity"),
    ]


def _prefix_extension(size: Column, percent: int) -> Column:
    """Return the number of extra prefix tokens for a long line, where the bitmap filter is less selective.

    The required prefix overlap increases by the same amount.
    """
    return shiftright(size.cast("bigint") * percent, 13)


def _summarize(lines: DataFrame, n_counters: int, percent: int) -> DataFrame:
    """Return each line's keys, ``size``, bitmaps and ``prefix``, with its ``last_token`` and three ``lowest`` hashes."""

    def to_token(word_hash: Column) -> Column:
        # Tokens are never null. The coalesce marks them non-nullable so Spark can sort them as primitives.
        return (
            coalesce(get("rarity_table", word_hash.bitwiseAND(n_counters - 1)), lit(0))
            + word_hash
        )

    size = F.size("hashes")
    prefix_size = (
        floor(size.cast("bigint") * (100 - percent) / 100)
        + 1
        + _prefix_extension(size, percent)
    )
    summaries = lines.withColumn(
        "rarity_table", _build_frequency_offsets(lines, n_counters)
    ).select(
        *LINE_KEYS,
        size.alias("size"),
        *_parity_bitmaps(),
        F.slice(
            sort_array(transform("hashes", to_token)), 1, prefix_size.cast("int")
        ).alias("prefix"),
    )
    prefix_hashes = transform(
        "prefix", lambda token: token.bitwiseAND((1 << HASH_BITS) - 1)
    )
    lowest_hashes = F.slice(sort_array(prefix_hashes), 1, 3)
    return summaries.withColumns(
        {"last_token": try_element_at("prefix", lit(-1)), "lowest": lowest_hashes}
    )


def _as_partner(postings: DataFrame) -> DataFrame:
    return postings.withColumnsRenamed(
        {name: f"partner_{name}" for name in postings.columns if name != "token"}
    )


def _partner_is_earlier() -> Column:
    key = col("key")
    partner_key = col("partner_key")
    return (partner_key < key) | (partner_key == key) & (
        col("partner_line_no") < col("line_no")
    )


def _passes_bitmap_filter(percent: int) -> Column:
    """Return whether a pair can meet the threshold, given that each differing bit implies a differing word."""
    odd_diff = zeroifnull(col("odd_parity").bitwiseXOR(col("partner_odd_parity")))
    even_diff = col("parity").bitwiseXOR(col("partner_parity")).bitwiseXOR(odd_diff)
    total_size = col("size").cast("bigint") + col("partner_size")
    return (bit_count(odd_diff) + bit_count(even_diff)) * (
        100 + percent
    ) <= total_size * (100 - percent)


def _minhash_candidate_pairs(lines: DataFrame, percent: int) -> DataFrame:
    """Pair each line in a large bucket with the bucket's representatives: its first line and its smallest line.

    Lines in a bucket share two of their three lowest prefix hashes, as most near-duplicates do. A pair is kept only
    if the representative is the earlier line and the pair passes the bitmap filter.
    """
    bucket_keys = (
        xxhash64(*(get("lowest", index) for index in indices))
        for indices in combinations(range(3), 2)
    )
    entries = lines.select(*SUMMARY_COLUMNS, explode(array(*bucket_keys)).alias("look"))
    large_buckets = (
        entries.groupBy("look").count().filter(col("count") >= LARGE_BUCKET_THRESHOLD)
    )
    members = materialize(apply_bloom_filter(entries, large_buckets, ["look"]))
    first = F.min(struct(*SUMMARY_COLUMNS))
    smallest = min_by(struct(*SUMMARY_COLUMNS), struct("size", *LINE_KEYS))
    representatives = members.groupBy("look").agg(
        explode(array_distinct(array(first, smallest))).alias("leader")
    )
    partner_cols = (
        col("leader")[name].alias(f"partner_{name}") for name in SUMMARY_COLUMNS
    )
    pairs = join_lookup(members, representatives, ["look"]).select(
        *SUMMARY_COLUMNS, *partner_cols
    )
    return pairs.filter(_partner_is_earlier() & _passes_bitmap_filter(percent)).select(
        *LINE_KEYS, *PARTNER_LINE_KEYS
    )


def _prefix_candidate_pairs(lines: DataFrame, percent: int) -> DataFrame:
    """Pair each line not yet marked as a duplicate with every earlier line that passes the filters."""
    postings = lines.select(
        *SUMMARY_COLUMNS, "settled", posexplode("prefix").alias("position", "token")
    )
    size = col("size").cast("bigint")
    partner_size = col("partner_size").cast("bigint")
    suffix = size - col("position")
    partner_suffix = partner_size - col("partner_position")
    # When neither line is a known duplicate, the larger is the probe side, so the smaller can index a shorter prefix.
    in_index_prefix = (suffix + _prefix_extension(size, percent)) * (
        100 + percent
    ) >= size * 2 * percent
    is_probe = ~col("settled")
    is_indexed = col("settled") | in_index_prefix

    # Tokens too rare to overload a task need no salting, so both join sides can reuse one shuffle. An always-false
    # predicate on the partition id prevents their filters from being pushed down below that shuffle.
    hot_level = math.floor(
        math.log2(SizeThresholds.of(lines.sparkSession).task_rows) * LEVELS_PER_DOUBLING
    )
    is_hot = col("token") >= hot_level << HASH_BITS
    barrier = spark_partition_id() < 0
    rare = postings.filter(~is_hot).repartition("token")
    hot = postings.filter(is_hot)
    joined = rare.filter(is_probe | barrier).join(
        _as_partner(rare.filter(is_indexed | barrier)).hint("merge"), "token"
    )
    if not lines.filter(col("last_token") >= hot_level << HASH_BITS).isEmpty():
        hot = materialize(hot)
        joined = joined.unionByName(
            salted_join(
                hot.filter(is_probe), _as_partner(hot.filter(is_indexed)), ["token"]
            )
        )

    is_earlier = _partner_is_earlier()
    is_canonical = when(
        col("partner_settled") | (partner_size == size), is_earlier
    ).otherwise(partner_size < size)
    length_filter = (
        least(size, partner_size) * 100 >= greatest(size, partner_size) * percent
    )
    extension = _prefix_extension(least(size, partner_size), percent)
    position_filter = (least(suffix, partner_suffix) + extension) * (100 + percent) >= (
        size + partner_size
    ) * percent
    candidates = joined.filter(
        _passes_bitmap_filter(percent) & length_filter & position_filter & is_canonical
    )
    pair_keys = (
        when(is_earlier, col(name)).otherwise(col(swapped_name)).alias(name)
        for name, swapped_name in zip(
            LINE_KEYS + PARTNER_LINE_KEYS, PARTNER_LINE_KEYS + LINE_KEYS
        )
    )
    return (
        candidates.groupBy(*pair_keys)
        .agg((count("*") > F.max(extension)).alias("enough"))
        .filter("enough")
    )


def _verify_candidates(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Return the keys of lines that meet the similarity threshold with at least one candidate partner."""
    line_id = struct(*LINE_KEYS)
    partner_id = struct(*(col(f"partner_{name}").alias(name) for name in LINE_KEYS))
    pairs = materialize(pairs)
    pair_docs = apply_bloom_filter(
        texts, pairs.select(explode(array("key", "partner_key")).alias("key")), ["key"]
    )
    lines = _explode_lines(pair_docs).select(
        line_id.alias("key"), col("line").alias("text")
    )
    pair_texts = join_pair_texts(
        pairs.select(line_id.alias("key"), partner_id.alias("other")), lines
    )
    word_sets = pair_texts.select(
        "key.*", *(_word_set(name).alias(name) for name in ("text", "other_text"))
    )
    overlap = F.size(array_intersect("text", "other_text")).cast("bigint")
    is_similar = (
        overlap * (100 + percent)
        >= (F.size("text").cast("bigint") + F.size("other_text")) * percent
    )
    return materialize(
        word_sets.groupBy(LINE_KEYS)
        .agg(F.max(is_similar).alias("similar"))
        .filter("similar")
        .select(LINE_KEYS)
    )


def _find_repeated_lines(
    texts: DataFrame, percent: int, n_counters: int, scratch: Folder
) -> DataFrame:
    with cached(_hash_lines(texts), StorageLevel.DISK_ONLY) as hashed:
        lines = with_first_occurrence(
            hashed.filter("has_words"), struct(*LINE_KEYS, "checksum")
        )
        is_dup = (col("first") != struct(*LINE_KEYS, "checksum")) & (
            col("first.checksum") == col("checksum")
        )
        exact_dups = scratch.store("copies", lines.filter(is_dup).select(LINE_KEYS))
        distinct = scratch.store(
            "distinct", _summarize(lines.filter(~is_dup), n_counters, percent)
        )
    minhash_dups = _verify_candidates(
        _minhash_candidate_pairs(distinct, percent), texts, percent
    )
    flagged = (
        Lookup(minhash_dups.withColumn("settled", lit(True)), LINE_KEYS)
        .join(distinct, "left")
        .fillna({"settled": False})
    )
    prefix_dups = _verify_candidates(
        _prefix_candidate_pairs(flagged, percent), texts, percent
    )
    return exact_dups.union(minhash_dups).union(prefix_dups)


def remove_repeated_lines(
    documents: DataFrame, percent: int = 80, counter_bits: int = 18
) -> DataFrame:
    """Remove each line whose word set has a Jaccard similarity of at least ``percent`` with any earlier line.

    Lines are split on line feeds and ordered by ``doc_id`` (nulls last), then by line number. The earlier line may be
    in the same document and may itself be removed. Words are split on ASCII whitespace and are case-sensitive. Lines
    with no words are always kept. For duplicate rows, the first is processed as if it were unique and the others lose
    every line that has words.

    Returns every input row, with ``text`` set to the remaining lines (null stays null) and ``removed_lines`` holding
    the zero-based numbers of the removed lines. An existing ``removed_lines`` column is overwritten.

    Each task counts words in ``2 ** counter_bits`` counters, and the totals are broadcast at eight bytes each. More
    counters order a large vocabulary more accurately, which reduces join work but never changes the result.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must lie from 1 to 100")
    if not 0 <= counter_bits <= MAX_COUNTER_BITS:
        raise ValueError(f"counter_bits must lie from 0 to {MAX_COUNTER_BITS}")
    rows = keyed(documents)
    with scratch_folder(documents.sparkSession) as scratch:
        duplicates = _find_repeated_lines(
            rows.select("key", "row.text"), percent, 1 << counter_bits, scratch
        )
        removals = duplicates.groupBy("key").agg(
            sort_array(collect_list("line_no")).alias("removed")
        )
        rows = join_lookup(rows, removals, ["key"], "left")

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(sequence(lit(0), F.size(lines) - 1), "removed")
        return array_join(
            transform(remaining_indices, lambda line_no: get(lines, line_no)), "\n"
        )

    new_text = when(
        isnotnull("removed"),
        evaluate_once(_split_lines("row.text"), join_remaining_lines),
    )
    return restore_input_columns(
        rows,
        text=coalesce(new_text, "row.text"),
        removed_lines=coalesce("removed", array()),
    )
