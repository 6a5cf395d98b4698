"""Byte-level BPE tokenization from a token rank file, backed by SentencePiece.

Rank-based BPE merges the adjacent pair whose result has the lowest rank, while SentencePiece merges the one with the
highest score; both break ties by taking the leftmost pair. A model with one piece per token, one character per byte and
the negated rank as the score therefore tokenizes identically. The model is serialised directly, without training.
"""

from __future__ import annotations

import base64
import codecs
import struct
from array import array
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from carepace.llm.corpus import with_derived_columns
from carepace.llm.tasks import limit_arrow_batch_size, apply_text_udf
from carepace.llm.words import prefix_sum

# The GPT-2 pre-tokenization regex. Merges never cross pre-token boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Approximate limit on the number of distinct pre-tokens whose ids are cached per task.
CACHED_PRETOKENS = 100_000

# Byte b maps to the character U+0100 + b. None of these is whitespace or reserved by SentencePiece.
_ALPHABET = "".join(chr(0x100 + byte) for byte in range(256))

# Field numbers and enum values of SentencePiece's ModelProto.
_MODEL_PIECES = 1
_MODEL_TRAINER = 2
_MODEL_NORMALIZER = 3
_PIECE_TEXT = 1
_PIECE_SCORE = 2
_PIECE_TYPE = 3
_TYPE_UNKNOWN = 2
_TRAINER_MODEL_TYPE, _MODEL_TYPE_BPE = 3, 2
_NORMALIZER_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5


@dataclass(frozen=True)
class Vocabulary:
    """A serialised SentencePiece model, the rank of each piece, and the pre-tokenization regex."""

    model: bytes
    ranks: list[int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_ranks(
        cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold every single byte")
        if max(ranks.values()) > 2**24:
            raise ValueError("scores cannot tell ranks above 2**24 apart")
        tokens = sorted(filter(None, ranks), key=ranks.get)
        pieces = [
            _encode_protobuf_message(
                {
                    _PIECE_TEXT: _bytes_to_piece(token),
                    _PIECE_SCORE: -float(ranks[token]),
                }
            )
            for token in tokens
        ]
        pieces.append(
            _encode_protobuf_message({_PIECE_TEXT: "<unk>", _PIECE_TYPE: _TYPE_UNKNOWN})
        )
        disabled_flags = dict.fromkeys(
            [_ADD_DUMMY_PREFIX, _REMOVE_EXTRA_WHITESPACES, _ESCAPE_WHITESPACES], 0
        )
        settings = {
            _MODEL_TRAINER: _encode_protobuf_message(
                {_TRAINER_MODEL_TYPE: _MODEL_TYPE_BPE}
            ),
            _MODEL_NORMALIZER: _encode_protobuf_message(
                {_NORMALIZER_NAME: "identity"} | disabled_flags
            ),
        }
        model = b"".join(
            _encode_protobuf_message({_MODEL_PIECES: piece}) for piece in pieces
        ) + _encode_protobuf_message(settings)
        return cls(model, [ranks[token] for token in tokens], pattern)

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a file with one Base64-encoded token and its rank per line. Only the driver needs the file."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )


class Codec:
    """Encodes and decodes Arrow batches. The model is loaded lazily inside each task."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._packed_ids: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.Array:
        pretokenize = regex.compile(self._vocabulary.pattern).findall
        pretokens = [pretokenize(text, concurrent=False) for text in texts.to_pylist()]
        if len(self._packed_ids) > CACHED_PRETOKENS:
            self._packed_ids.clear()
        self._remember(set(chain.from_iterable(pretokens)).difference(self._packed_ids))
        packed_rows = [
            b"".join(map(self._packed_ids.__getitem__, row)) for row in pretokens
        ]
        offsets = prefix_sum(np.fromiter(map(len, packed_rows), np.int64)) // 4
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed_rows), np.int32)
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        offsets = prefix_sum(ids.value_lengths().fill_null(0).to_numpy())
        tokens = pa.ListArray.from_arrays(
            offsets, self._token_of_rank.take(ids.flatten()), mask=ids.is_null()
        )
        return pc.binary_join(tokens, b"")

    def round_trip(self, texts: pa.Array) -> pa.Array:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])

    def _remember(self, pretokens: Iterable[str]) -> None:
        """Encode and cache pre-tokens. One that is in the vocabulary is never split, even if no merge sequence produces it."""
        pieces = {
            pretoken: _bytes_to_piece(pretoken.encode()) for pretoken in pretokens
        }
        encoded_pieces = (
            self._processor.encode(list(pieces.values()), num_threads=1)
            if pieces
            else []
        )
        rank_by_piece = self._rank_of_piece
        get_rank = self._vocabulary.ranks.__getitem__
        for (pretoken, piece), piece_ids in zip(pieces.items(), encoded_pieces):
            ranks = (
                [rank_by_piece[piece]]
                if piece in rank_by_piece
                else map(get_rank, piece_ids)
            )
            self._packed_ids[pretoken] = array("i", ranks).tobytes()

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._vocabulary.model)

    @cached_property
    def _rank_of_piece(self) -> dict[str, int]:
        ranks = self._vocabulary.ranks
        return dict(zip(self._processor.id_to_piece(list(range(len(ranks)))), ranks))

    @cached_property
    def _token_of_rank(self) -> pa.Array:
        token_by_rank = {
            rank: _piece_to_bytes(piece) for piece, rank in self._rank_of_piece.items()
        }
        return pa.array(
            map(token_by_rank.get, range(max(token_by_rank) + 1)), pa.binary()
        )


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each document, adding ``token_ids`` and ``n_tokens`` without a shuffle.

    There are no special tokens: anything resembling one is encoded as plain text. Null or empty text yields no ids.
    """
    return with_derived_columns(
        docs,
        apply_text_udf(docs.sparkSession, Codec(vocabulary).encode, "array<int>"),
        _token_columns,
    )


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Combine ``encode_documents`` and ``decode_documents``, using one Python worker per task instead of two."""
    round_trip_col = apply_text_udf(
        docs.sparkSession,
        Codec(vocabulary).round_trip,
        "struct<ids: array<int>, decoded: binary>",
    )
    return with_derived_columns(
        docs,
        round_trip_col,
        lambda result: _token_columns(result["ids"]) | {"decoded": result["decoded"]},
    )


def decode_documents(encoded_docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column; a partial token sequence may not be valid UTF-8.

    A null array, or one containing a null, decodes to null. An out-of-range id raises an error.
    """
    limit_arrow_batch_size(encoded_docs.sparkSession)
    codec = Codec(vocabulary)

    def decode(ids: pa.Array) -> pa.Array:
        return codec.decode(ids)

    return encoded_docs.withColumn(
        "decoded", F.arrow_udf(decode, "binary")("token_ids")
    )


def _token_columns(ids: Column) -> dict[str, Column]:
    return {"token_ids": ids, "n_tokens": F.size(ids).cast("long")}


def _bytes_to_piece(token: bytes) -> str:
    return codecs.charmap_decode(token, "strict", _ALPHABET)[0]


def _piece_to_bytes(piece: str) -> bytes:
    return bytes(ord(char) - ord(_ALPHABET[0]) for char in piece)


def _encode_protobuf_message(fields: Mapping[int, int | float | str | bytes]) -> bytes:
    """Encode a mapping of field numbers to values in the protobuf wire format."""
    parts = []
    for field_number, value in fields.items():
        if isinstance(value, int):
            parts += [_encode_varint(field_number << 3), _encode_varint(value)]
        elif isinstance(value, float):
            parts += [_encode_varint(field_number << 3 | 5), struct.pack("<f", value)]
        else:
            payload = value.encode() if isinstance(value, str) else value
            parts += [
                _encode_varint(field_number << 3 | 2),
                _encode_varint(len(payload)),
                payload,
            ]
    return b"".join(parts)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
