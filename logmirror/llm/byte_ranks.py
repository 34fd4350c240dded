"""Fast encoding for plain byte-level BPE tokenizers by loading the vocabulary into ``tiktoken`` as merge ranks."""

import json

import numpy as np
import pyarrow as pa
import tiktoken

from logmirror.llm.arrays import Texts, lengths_to_offsets, span_sums

# The split pattern of byte-level pre-tokenizers, and the bytes that map to themselves in their vocabularies.
PRETOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

FIRST_UNSETTLED_BYTE = 0xD4
"""Lowest UTF-8 lead byte for U+0500 and above. Regex engines may classify recently added characters differently."""


def _is_plain_byte_bpe(spec: dict) -> bool:
    """Return whether a tokenizer only applies the split pattern and byte merges, with ids assigned in merge order."""
    model = spec["model"]
    pretok = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    merged_tokens = (
        "".join(pair.split(" ") if isinstance(pair, str) else pair)
        for pair in model.get("merges", ())
    )
    return (
        (pretok.get("type"), pretok.get("add_prefix_space"), pretok.get("use_regex"))
        == ("ByteLevel", False, True)
        and "merges" in model
        and not (spec["normalizer"] or any(map(model.get, unsupported_options)))
        and all(
            model["vocab"].get(token) == rank
            for rank, token in enumerate(merged_tokens, start=256)
        )
    )


class ByteRanks:
    """Batch encoder that avoids creating a Python object per pre-token."""

    def __init__(self, spec: dict):
        non_printable_bytes = (
            byte for byte in range(256) if byte not in PRINTABLE_BYTES
        )
        byte_decoder = dict(enumerate(non_printable_bytes, start=256))
        n_ranks = 256 + len(spec["model"]["merges"])
        tokens = sorted(spec["model"]["vocab"], key=spec["model"]["vocab"].get)[
            :n_ranks
        ]
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): rank
            for rank, token in enumerate(tokens)
        }
        self._encoding = tiktoken.Encoding(
            "ranks", pat_str=PRETOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._token_bytes = np.array([len(token) for token in tokens])
        self._is_doubtful = np.arange(256) >= FIRST_UNSETTLED_BYTE
        self._is_doubtful[
            [added["content"].encode()[0] for added in spec["added_tokens"]]
        ] = True

    @classmethod
    def of(cls, tokenizer_json: bytes) -> "ByteRanks | None":
        """Build an encoder from a tokenizer's JSON, or return None if it is not plain byte-level BPE."""
        spec = json.loads(tokenizer_json)
        return cls(spec) if _is_plain_byte_bpe(spec) else None

    def can_encode(self, pretokens: Texts) -> np.ndarray:
        """Return a mask of pre-tokens with no byte that starts an added token and no character at or above U+0500."""
        return span_sums(self._is_doubtful[pretokens.data], pretokens.offsets) == 0

    def encode(self, pretokens: Texts) -> pa.BinaryArray:
        """Return the token ids of each pre-token.

        Each must start with a space and end with a visible character, so the batch can be encoded as a single text.
        """
        ids = self._encoding.encode_to_numpy(
            pretokens.data.tobytes().decode(), disallowed_special=()
        )
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), pretokens.offsets
        )
        return Texts(ids.view(np.uint8), token_offsets * ids.itemsize).to_arrow()
