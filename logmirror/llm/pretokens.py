"""Tokenize text by pre-tokens: short spans that no token crosses, so each needs to be encoded only once.

Text is split before every space that follows a non-whitespace character. Byte-level BPE and SentencePiece never merge
across these boundaries, so the token ids of a text are the concatenated ids of its pre-tokens.
"""

import os
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from logmirror.llm.arrays import Texts
from logmirror.llm.byte_ranks import ByteRanks

ID_BYTES = 4
CACHE_BYTES = 160 << 20
CACHE_ENTRY_OVERHEAD = 120
ENCODE_BATCH_SIZE = 2048
PRETOKEN_SLICE_BYTES = 2 << 20
SPACE_MARK = "▁"
"""SentencePiece's space marker. A literal occurrence in the input is treated as a space."""

WHITESPACE_CHARS = [chr(code) for code in range(0x3001) if chr(code).isspace()] + [
    "᠎",
    SPACE_MARK,
]
PROBE_TEXT = "It's  a test,\nof 2024 cuts: été  and \t more \n\n here "


def tokenizer_file(name: str) -> str:
    """Return the path of a vocabulary file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """A tokenizer loaded from the content of a ``.model`` or ``.json`` file, with a cache of about ``cache_bytes``.

    Token ids are returned as little-endian 32-bit integers in a byte string, without special tokens, truncation or
    padding.
    """

    def __init__(self, suffix: str, content: bytes, cache_bytes: int = CACHE_BYTES):
        self._pieces = self._tokenizer = self._ranks = None
        if suffix == ".model":
            self._pieces = sentencepiece.SentencePieceProcessor(model_proto=content)
        else:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._tokenizer = tokenizers.Tokenizer.from_buffer(content)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
            self._ranks = ByteRanks.of(content)
        self._ends_blank = np.zeros((256, 256), bool)
        for char_bytes in map(str.encode, WHITESPACE_CHARS):
            self._ends_blank[
                char_bytes[-2] if len(char_bytes) > 1 else slice(None), char_bytes[-1]
            ] = True
        self._cache: dict[bytes, bytes] = {}
        self._cache_bytes = self._room = cache_bytes

    def cut(self, texts: Texts) -> tuple[pa.BinaryArray, np.ndarray]:
        """Split ``texts`` into a flat array of pre-tokens and return it with the offsets that delimit each text."""
        data, offsets = texts
        if self._pieces is not None:
            # SentencePiece prepends a space to every non-empty text.
            non_empty = texts.lengths > 0
            data = np.insert(data, offsets[:-1][non_empty], 0x20)
            offsets = offsets + np.concatenate(([0], np.cumsum(non_empty)))
        spaces = np.flatnonzero(data[1:] == 0x20) + 1
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces] = ~self._ends_blank[data[spaces - 2], data[spaces - 1]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return Texts(data, boundaries).to_arrow(), np.searchsorted(boundaries, offsets)

    def encode(self, pretokens: pa.BinaryArray) -> pa.BinaryArray:
        """Encode each pre-token, in bulk where the tokenizer supports it and through the cache otherwise."""
        if self._ranks is None:
            return self._through_cache(pretokens.to_pylist())
        data, offsets = texts = Texts.of(pretokens)
        can_concat = (data[offsets[:-1]] == 0x20) & ~self._ends_blank[
            data[offsets[1:] - 2], data[offsets[1:] - 1]
        ]
        use_bulk = can_concat & self._ranks.can_encode(texts)
        try:
            bulk_ids = self._ranks.encode(Texts.of(pretokens.filter(use_bulk)))
        except UnicodeDecodeError:
            return self._through_cache(pretokens.to_pylist())
        encoded = pa.concat_arrays(
            [bulk_ids, self._through_cache(pretokens.filter(~use_bulk).to_pylist())]
        )
        return encoded.take(
            np.where(
                use_bulk, np.cumsum(use_bulk), len(bulk_ids) + np.cumsum(~use_bulk)
            )
            - 1
        )

    def check_cuts(self) -> None:
        """Raise ``ValueError`` if the tokenizer's tokens can cross pre-token boundaries."""
        pieces = (
            []
            if self._pieces is None
            else self._pieces.id_to_piece(list(range(self._pieces.vocab_size())))
        )
        pretokens, _ = self.cut(Texts.of(pa.array([PROBE_TEXT])))
        ids_match = (
            b"".join(self._encode_anew(pretokens.to_pylist()))
            == self._library_ids([PROBE_TEXT])[0]
        )
        if not ids_match or any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces
        ):
            raise ValueError("this tokenizer does not encode a text word by word")

    def _through_cache(self, pretokens: list[bytes]) -> pa.BinaryArray:
        """Look up pre-tokens in the cache and encode the misses. Evict the newer half of the cache when it is full."""
        encoded = list(map(self._cache.get, pretokens))
        misses = [i for i, ids in enumerate(encoded) if ids is None]
        for start in range(0, len(misses), ENCODE_BATCH_SIZE):
            indices = misses[start : start + ENCODE_BATCH_SIZE]
            for i, ids in zip(
                indices, self._encode_anew([pretokens[i] for i in indices])
            ):
                encoded[i] = self._cache[pretokens[i]] = ids
                self._room -= len(pretokens[i]) + len(ids) + CACHE_ENTRY_OVERHEAD
        if self._room < 0:
            # Frequent pre-tokens tend to appear early, so keep the oldest entries.
            while self._cache and self._room < self._cache_bytes // 2:
                self._room += (
                    sum(map(len, self._cache.popitem())) + CACHE_ENTRY_OVERHEAD
                )
        return pa.array(encoded, pa.binary())

    def _encode_anew(self, pretokens: list[bytes]) -> list[bytes]:
        texts = [pretoken.decode(errors="replace") for pretoken in pretokens]
        if self._pieces is None:
            return self._library_ids(texts)
        encoded_space = array("I", [self._pieces.piece_to_id(SPACE_MARK)]).tobytes()
        return [
            ids or encoded_space
            for ids in self._library_ids([text[1:] for text in texts])
        ]

    def _library_ids(self, texts: list[str]) -> list[bytes]:
        if self._pieces is not None:
            encoded = self._pieces.encode(texts, num_threads=1)
        else:
            encoded = (
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            )
        return [array("I", ids).tobytes() for ids in encoded]


class SharedEncoder:
    """Broadcasts a vocabulary file, so executors need no local copy, and keeps one encoder per Python worker."""

    def __init__(self, spark: SparkSession, path: str, cache_bytes: int = CACHE_BYTES):
        encoder_args = (Path(path).suffix, Path(path).read_bytes(), cache_bytes)
        Encoder(*encoder_args).check_cuts()
        self._shared = spark.sparkContext.broadcast({"arguments": encoder_args})

    def in_worker(self) -> Encoder:
        """Get or create the worker's encoder. It is stored on the broadcast value to reuse its cache across tasks."""
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = Encoder(*state["arguments"])
        return state["encoder"]
