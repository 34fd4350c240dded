"""Language-agnostic, document-level features for distinguishing prose from low-quality text."""

import string

import numpy as np

from logmirror.llm.arrays import (
    GOLDEN_GAMMA,
    Texts,
    changes,
    span_indices,
    span_hashes,
    span_sums,
)

BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase,
    "upper_case": string.ascii_uppercase,
    "digit": string.digits,
    "space": " \t\x0b\x0c\r",
    "line_feed": "\n",
    "full_stop": ".",
    "pause": ",;:",
    "exclamation": "!?",
    "quote": "'\"()-",
    "markup": "|<>[]{}=_/\\",
    "symbol": "#$%&*+@^`~",
    "non_ascii": "".join(map(chr, range(0x80, 0x100))),
}
FEATURES = (
    "n_bytes",
    "n_words",
    "n_lines",
    "bytes_per_word",
    "words_per_line",
    "short_word_share",
    "long_word_share",
    "capitalized_word_share",
    "letter_ended_word_share",
    "stop_ended_line_share",
    *(f"{name}_byte_share" for name in BYTE_CLASSES),
    *(
        f"{kind}_{unit}_share"
        for unit in ("word", "word_pair", "line")
        for kind in ("distinct", "commonest")
    ),
)


def _safe_divide(numerators: np.ndarray, denominators: np.ndarray) -> np.ndarray:
    return numerators / np.maximum(denominators, 1)


def _byte_mask(data: np.ndarray, characters: str) -> np.ndarray:
    is_member = np.zeros(256, bool)
    is_member[list(characters.encode("latin-1"))] = True
    return is_member[data]


def _byte_class_fractions(texts: Texts) -> np.ndarray:
    """Return the fraction of each text's bytes in each class. Control characters form a separate, omitted class."""
    n_classes = len(BYTE_CLASSES) + 1
    byte_to_class = np.full(256, len(BYTE_CLASSES), np.uint8)
    for class_id, characters in enumerate(BYTE_CLASSES.values()):
        byte_to_class[list(characters.encode("latin-1"))] = class_id
    bin_ids = span_indices(texts.lengths) * n_classes + byte_to_class[texts.data]
    counts = np.bincount(bin_ids, minlength=len(texts.lengths) * n_classes).reshape(
        -1, n_classes
    )
    return _safe_divide(counts.T[:-1], texts.lengths)


def _repetition_ratios(
    hashes: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> list[np.ndarray]:
    """Return each text's fraction of distinct hashes and the relative frequency of its most common hash."""
    hash_bits = np.uint64(64 - n_texts.bit_length())
    keys = np.sort(
        text_ids.astype(np.uint64) << hash_bits | hashes >> (np.uint64(64) - hash_bits)
    )
    run_starts = np.flatnonzero(changes(keys))
    run_text_ids = (keys[run_starts] >> hash_bits).astype(np.int64)
    max_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(max_counts, run_text_ids, np.diff(run_starts, append=len(keys)))
    n_hashes = np.bincount(text_ids, minlength=n_texts)
    return [
        _safe_divide(np.bincount(run_text_ids, minlength=n_texts), n_hashes),
        _safe_divide(max_counts, n_hashes),
    ]


def text_statistics(texts: Texts) -> np.ndarray:
    """Return one row of :data:`FEATURES` per text. All features are 0 for an empty text."""
    data, n_texts = texts.data, len(texts.lengths)
    words = texts.words()
    lines = texts.runs(data != 0x0A)
    n_words = np.diff(words.offsets)
    n_lines = np.diff(lines.offsets)
    word_hashes = span_hashes(data, words.starts, words.lengths)
    text_ids = span_indices(n_words)
    pair_ends = np.flatnonzero(~changes(text_ids))

    def mean_per_word(values: np.ndarray) -> np.ndarray:
        return _safe_divide(span_sums(values, words.offsets), n_words)

    columns = [
        texts.lengths,
        n_words,
        n_lines,
        mean_per_word(words.lengths),
        _safe_divide(n_words, n_lines),
        mean_per_word(words.lengths <= 3),
        mean_per_word(words.lengths > 20),
        mean_per_word(_byte_mask(data[words.starts], string.ascii_uppercase)),
        mean_per_word(
            _byte_mask(
                data[words.starts + words.lengths - 1],
                string.ascii_letters + BYTE_CLASSES["non_ascii"],
            )
        ),
        _safe_divide(
            span_sums(
                _byte_mask(data[lines.starts + lines.lengths - 1], '.!?"'),
                lines.offsets,
            ),
            n_lines,
        ),
        *_byte_class_fractions(texts),
        *_repetition_ratios(word_hashes, text_ids, n_texts),
        *_repetition_ratios(
            word_hashes[pair_ends - 1] * GOLDEN_GAMMA + word_hashes[pair_ends],
            text_ids[pair_ends],
            n_texts,
        ),
        *_repetition_ratios(
            span_hashes(data, lines.starts, lines.lengths),
            span_indices(n_lines),
            n_texts,
        ),
    ]
    return np.column_stack(columns).astype(np.float32)
