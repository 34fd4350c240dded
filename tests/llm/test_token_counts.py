from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from logmirror.llm import jobs, token_counts
from logmirror.llm.arrays import Texts
from logmirror.llm.pretokens import WHITESPACE_CHARS, Encoder, tokenizer_file
from logmirror.llm.token_counts import LengthTable, count_tokens
from tests.llm.support import (
    collect_tuples,
    documents,
    make_edge_case_rows,
    read_stored_documents,
)

PARTS = st.sampled_from(
    [
        *WHITESPACE_CHARS,
        *15 * " ",
        "the",
        "'s",
        "a",
        "12",
        ".",
        "é",
        "ā",
        "<|endoftext|>",
        "<s>",
        "\0",
    ]
)
TEXTS = st.lists(PARTS | st.characters(codec="utf-8"), max_size=20).map("".join)


@cache
def library(name):
    """Return a reference encoder that maps a full text to token IDs using the tokenizer library directly."""
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=tokenizer_file(name)
        ).encode
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_file(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def reference_token_counts(rows, name):
    return Counter(
        (doc_id, len((text or "").encode()), len(library(name)(text or "")))
        for doc_id, text, _ in rows
    )


@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_pretoken_encoding_matches_full_text_encoding(name):
    encoder = Encoder(
        Path(name).suffix, Path(tokenizer_file(name)).read_bytes(), cache_bytes=5_000
    )
    encoder.check_cuts()

    @settings(deadline=None, max_examples=300)
    @given(st.lists(TEXTS, min_size=1, max_size=4))
    def assert_encodings_match(texts):
        pretokens, offsets = encoder.cut(Texts.of(pa.array(texts)))
        encoded = encoder.encode(pretokens).to_pylist()
        for text, start, end in zip(texts, offsets, offsets[1:]):
            assert np.frombuffer(
                b"".join(encoded[start:end]), "<u4"
            ).tolist() == library(name)(text)

    assert_encodings_match()


def test_rejects_tokenizer_whose_tokens_span_words():
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"?": 0}, unk_token="?")
    )
    with pytest.raises(ValueError, match="word by word"):
        Encoder(".json", tokenizer.to_str().encode()).check_cuts()


def test_length_table_lookup_matches_only_known_pretokens():
    pretokens = pa.array([f" w{i}".encode() for i in range(5_000)])
    table = LengthTable.of(pretokens[:3_000], np.arange(3_000))
    assert table.look_up(pretokens).tolist() == [*range(3_000), *2_000 * [-1]]


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "byte_bpe_50k.json"])
def test_handles_edge_cases_and_empty_input_with_small_caches(
    spark, monkeypatch, rows, name
):
    monkeypatch.setattr(token_counts, "MERGED_AT_ONCE", 2)
    counts_df = count_tokens(
        documents(spark, rows, clashing=True),
        tokenizer_file(name),
        table_size=10,
        cache_bytes=999,
    )
    assert Counter(collect_tuples(counts_df)) == reference_token_counts(rows, name)


def test_job_matches_reference_tokenizer(spark, sample):
    expected = [
        (*row, row[-1] > 4096)
        for row in reference_token_counts(
            read_stored_documents(sample), "piece_bpe_32k.model"
        )
    ]
    assert sorted(collect_tuples(jobs.token_counts(spark, sample))) == sorted(expected)
