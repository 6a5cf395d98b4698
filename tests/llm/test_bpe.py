"""Tests for SentencePiece-backed byte-level BPE, using tiktoken as the reference implementation."""

from __future__ import annotations

import base64
import os
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from carepace.llm import bpe
from carepace.llm.queries import VOCABULARY_FILE
from tests.llm.support import (
    make_corpus,
    prose,
    collect_and_check_conflicting_columns,
    with_conflicting_columns,
)

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    lines = Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@pytest.fixture(scope="module")
def expected_ids(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def codec(ranks) -> bpe.Codec:
    return bpe.Codec(bpe.Vocabulary.from_ranks(ranks))


@given(
    texts=st.lists(
        st.text(
            st.characters(exclude_categories=["Cs", "Cn"])
            | st.sampled_from(" \n\t'stealing1")
        )
    )
)
@settings(deadline=None, database=None)
def test_encoding_matches_tiktoken_and_round_trips(codec, expected_ids, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(expected_ids, texts))
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_encodes_and_decodes_edge_case_rows_in_spark(
    spark, monkeypatch, ranks, expected_ids
):
    monkeypatch.setattr(bpe, "CACHED_PRETOKENS", 5)
    whitespace_text = "a \x1c b\x1f\x1f \x85    ᠎﻿ c  \r\n"
    texts = [
        None,
        "",
        "<|endoftext|> <unk> ▁",
        whitespace_text,
        "I'LL he's\x00",
        "a" * 20_000,
        prose(1, 100_000),
        "日本語 😀",
    ]
    rows = [*enumerate(texts), (2, texts[2]), (None, "x")]
    vocabulary = bpe.Vocabulary.from_ranks(ranks)
    encoded = bpe.encode_documents(
        with_conflicting_columns(make_corpus(spark, rows)), vocabulary
    )
    decoded = collect_and_check_conflicting_columns(
        bpe.decode_documents(encoded, vocabulary)
    )
    for row, (_, text) in zip(decoded, rows, strict=True):
        assert row["token_ids"] == expected_ids(text or "") and row["n_tokens"] == len(
            row["token_ids"]
        )
        assert row["decoded"] == (text or "").encode()


def test_handles_rank_gaps_and_tokens_unreachable_by_merges():
    codec = bpe.Codec(
        bpe.Vocabulary.from_ranks(SINGLE_BYTES | {b"bc": 300, b"ab": 400, b"xyz": 500})
    )
    assert codec.encode(pa.array(["abc", "xyz", "xyzab"])).to_pylist() == [
        [97, 300],
        [500],
        [120, 121, 122, 400],
    ]
    ids = pa.array([[500, 0xC3], None, [None], []], pa.list_(pa.int32()))
    assert codec.decode(ids).to_pylist() == [b"xyz\xc3", None, None, b""]


def test_rejects_vocabulary_missing_single_byte_tokens():
    with pytest.raises(ValueError, match="every single byte"):
        bpe.Vocabulary.from_ranks({b"a": 0})
