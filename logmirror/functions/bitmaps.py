"""Offset sets encoded as bitmaps of 64-bit words.

Offset ``o`` is bit ``o mod 64`` of word ``o div 64``. Bitwise OR aggregation deduplicates rows and runs before the
shuffle, so comparing a log with its deliveries shuffles up to 64 times fewer rows than a record-level join.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bitwise_not,
    call_function,
    coalesce,
    lit,
    sequence,
    shiftright,
    try_subtract,
    when,
)

WORD_SHIFT = 6
WORD_BITS = 1 << WORD_SHIFT


def _shift_left(value: int, n_bits: Column) -> Column:
    return call_function("shiftleft", lit(value).cast("bigint"), n_bits.cast("int"))


def word_index(offset: Column | str) -> Column:
    """Return the index of the word that contains ``offset``."""
    return shiftright(offset, WORD_SHIFT)


def bit_mask(offset: Column) -> Column:
    """Return a mask with only the bit for ``offset`` set."""
    return _shift_left(1, offset.bitwiseAND(WORD_BITS - 1))


def contains_offset(bits: Column, offset: Column) -> Column:
    """Check whether the bit for ``offset`` is set in ``bits``. A null bitmap is treated as empty."""
    return coalesce(bits.bitwiseAND(bit_mask(offset)) != 0, lit(False))


def clear_bits(bits: Column, mask: Column) -> Column:
    """Clear the bits that are set in ``mask``. A null mask leaves ``bits`` unchanged."""
    return bits.bitwiseAND(bitwise_not(coalesce(mask, lit(0))))


def below(bits: Column, word_idx: Column, bound: Column) -> Column:
    """Keep only the offsets below ``bound`` in the word ``bits`` at ``word_idx``. A null bound keeps none."""
    return (
        when(word_idx < word_index(bound), bits)
        .when(
            word_idx == word_index(bound),
            clear_bits(bits, _shift_left(-1, bound.bitwiseAND(WORD_BITS - 1))),
        )
        .otherwise(0)
    )


def lowest_offset(bits: Column, word_idx: Column) -> Column:
    """Return the lowest offset in the word ``bits`` at ``word_idx``, or null if no bit is set."""
    trailing_zeros = coalesce(
        bit_count(clear_bits(try_subtract(bits, lit(1)), bits)), lit(WORD_BITS - 1)
    )
    return when(bits != 0, word_idx * WORD_BITS + trailing_zeros)


def bitmap_to_offsets(bits: Column, word_idx: Column) -> Column:
    """Decode the word ``bits`` at ``word_idx`` into an ascending array of offsets."""
    start = word_idx * WORD_BITS
    return F.filter(
        sequence(start, start + (WORD_BITS - 1)),
        lambda offset: contains_offset(bits, offset),
    )


def count_offsets(bits: Column | str) -> Column:
    """Sum the number of set bits across a group's words, returning 0 if there are no words."""
    return coalesce(F.sum(bit_count(bits)), lit(0))
