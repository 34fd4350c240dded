"""Executor-side computation of shingle sets and prefix signatures for the Jaccard similarity join.

The signatures follow the partitioned k-wise scheme of Wang et al., "Local similarity search for unstructured text"
(2016).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from logmirror.llm.arrays import (
    GOLDEN_GAMMA,
    Texts,
    lengths_to_offsets,
    span_indices,
    ranges,
    mix64,
    span_hashes,
)

PREFIX_TOKENS_PER_CLASS = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts by Jaccard similarity and for indexing frequent shingles.

    Attributes:
        shingle_words: number of words per shingle. A shorter text yields one shingle, or none if it has no words.
        percent: minimum Jaccard similarity of two shingle sets, as an integer percentage so comparisons are exact.
        combination_size: number of frequent shingles per signature. Affects performance only.
    """

    shingle_words: int = 5
    percent: int = 80
    combination_size: int = 2

    def __post_init__(self):
        if not (
            self.shingle_words > 0
            and 0 < self.percent <= 100
            and self.combination_size > 1
        ):
            raise ValueError(
                "shingles need a word, combinations two tokens, and percent must lie from 1 to 100"
            )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the unhashed shingles of ``text``. Words are split on ASCII whitespace, and only A-Z is lowercased."""
        words = text.lower().split()
        return set(
            zip(
                *(words[shift:] for shift in range(min(len(words), self.shingle_words)))
            )
        )

    def links(self, left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= self.percent * (
            len(left) + len(right) - overlap
        )

    def token_sets(self, texts: Texts) -> Iterator[np.ndarray]:
        """Yield the sorted 64-bit hashes of each text's distinct shingles."""
        words = texts.words()
        lowercased = np.frombuffer(texts.data.tobytes().lower(), np.uint8)
        n_words = np.diff(words.offsets)
        padding = self.shingle_words - 1
        starts = lengths_to_offsets(n_words + padding)
        word_hashes = np.zeros(starts[-1] + padding, np.uint64)
        word_hashes[ranges(starts[:-1], n_words)] = span_hashes(
            lowercased, words.starts, words.lengths
        )
        hashes = np.zeros(starts[-1], np.uint64)
        for shift in range(self.shingle_words):
            hashes = hashes * GOLDEN_GAMMA + word_hashes[shift : shift + len(hashes)]
        hashes = mix64(hashes)
        for start, n_shingles in zip(
            starts.tolist(), np.maximum(n_words - padding, n_words > 0).tolist()
        ):
            tokens = np.sort(hashes[start : start + n_shingles])
            is_duplicate = tokens[1:] == tokens[:-1]
            yield (
                np.delete(tokens, np.flatnonzero(is_duplicate))
                if is_duplicate.any()
                else tokens
            )

    def signatures(
        self, tokens: np.ndarray, n_rare: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a set's prefix signatures and their overlap upper bounds. ``tokens`` must be in the global order.

        The first ``n_rare`` tokens serve as single-token signatures. If they do not fill the prefix, it is extended
        with combinations of frequent tokens. Two matching sets always share a signature whose bound, on both sides, is
        at least their overlap.
        """
        size = len(tokens)
        prefix_length = min(size, size - self._least_overlap(size) + 1)
        rare_tokens = tokens[: min(prefix_length, n_rare)]
        signatures = [rare_tokens]
        overlap_bounds = [size - np.arange(len(rare_tokens))]
        if n_rare < prefix_length:
            # The smaller set of a pair determines the classes, so cover every size bucket that it could fall into.
            for size_bucket in range(
                self._least_overlap(size).bit_length(), size.bit_length() + 1
            ):
                hashes, bounds = self._combinations(
                    tokens[n_rare:], prefix_length - n_rare, 1 << (size_bucket - 1)
                )
                signatures.append(hashes)
                overlap_bounds.append(bounds)
        return np.concatenate(signatures), np.concatenate(overlap_bounds)

    def _least_overlap(self, size: int) -> int:
        return -(-self.percent * size // 100)

    def _combinations(
        self, tokens: np.ndarray, coverage: int, min_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Hash all k-token combinations within each class, using the shortest prefix with the required ``coverage``.

        Frequent tokens are hash-partitioned into classes. The first k - 1 tokens of a class add no coverage, and each
        further token covers one token that a matching set may lack. The number of classes is capped so that the full
        set always provides enough coverage.
        """
        k = min(self.combination_size, self._least_overlap(min_size))
        target_classes = (
            min_size * (100 - self.percent) // (100 * PREFIX_TOKENS_PER_CLASS)
        )
        n_classes = max(
            1, min(target_classes, (self._least_overlap(min_size) - 1) // max(1, k - 1))
        )
        classes = (tokens % np.uint64(n_classes)).astype(np.int64)
        positions = np.argsort(classes, kind="stable")
        rank = ranges(0, np.bincount(classes))
        covering = np.flatnonzero(rank >= k - 1)
        selected = covering[np.argsort(positions[covering])[:coverage]]
        last_pos = positions[selected]
        hashes = tokens[positions[selected]] + np.uint64(n_classes)
        for _ in range(k - 1):
            parents = span_indices(rank[selected])
            selected = ranges(selected - rank[selected], rank[selected])
            last_pos = last_pos[parents]
            hashes = hashes[parents] * GOLDEN_GAMMA + tokens[positions[selected]]
        return hashes, len(tokens) - np.maximum(0, last_pos - n_classes * (k - 1))
