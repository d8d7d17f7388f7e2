"""Byte-level BPE tokenizer built from a ranks file and backed by SentencePiece.

Rank-based BPE repeatedly merges the leftmost adjacent pair whose concatenation has the lowest rank, while SentencePiece
BPE merges the leftmost pair with the highest score. A SentencePiece model can therefore be built directly from the
vocabulary without training: each byte maps to one character, each token to a piece scored by its negative rank, and
normalisation is disabled. Decoding maps the characters of each piece back to bytes.
"""

import base64
import struct
from collections.abc import Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from sentencepiece import SentencePieceProcessor

from siteledger.functions import ColumnOrName, as_column
from siteledger.llm.batches import (
    make_batch_udf,
    binary_array,
    flatten_bytes,
    lengths_to_offsets,
    cache_per_worker,
    sanitize_text,
)
from siteledger.llm.word_cache import WordCache

# Pre-tokenizer for the 50,000-token byte-level vocabularies: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Map bytes to characters starting at U+0100, none of which has a special meaning in SentencePiece.
_BYTE_TO_CHAR = {byte: 0x100 + byte for byte in range(256)}
_CHAR_TO_BYTE = {char: byte for byte, char in _BYTE_TO_CHAR.items()}

# Field numbers and enum values from the SentencePiece model protobuf.
_MODEL_FIELDS = {"pieces": 1, "trainer_spec": 2, "normalizer_spec": 3}
_PIECE_FIELDS = {"piece": 1, "score": 2, "type": 3}
_TRAINER_FIELDS = {"model_type": 3, "vocab_size": 4, "unk_id": 40}
_NORMALIZER_FIELDS = {
    "name": 1,
    "add_dummy_prefix": 3,
    "remove_extra_whitespaces": 4,
    "escape_whitespaces": 5,
}
_UNKNOWN_PIECE_TYPE = 2
_BPE_MODEL_TYPE = 2


class ByteBpe:
    """Column functions for BPE encoding and decoding, using a file of `<base64 token> <rank>` lines."""

    def __init__(self, ranks_path: str, pattern: str = SPLIT_PATTERN) -> None:
        ranks = read_ranks(ranks_path)
        self._codec = cache_per_worker(
            (build_sentencepiece_model(ranks), sorted(ranks.values())),
            partial(_Codec, pattern=pattern),
        )

    def encode(self, text: ColumnOrName) -> Column:
        """Encode the full text as token ids (ranks), encoding each pattern match independently.

        Null or empty text returns an empty array. Special tokens are not recognised and are encoded as ordinary text.
        """
        codec = self._codec
        return make_batch_udf(lambda texts: codec().encode(texts), "array<int>")(
            sanitize_text(text)
        )

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode token ids to bytes, which may not be valid UTF-8. Null returns empty bytes; an unknown id raises."""
        codec = self._codec
        return make_batch_udf(lambda id_lists: codec().decode(id_lists), "binary")(
            as_column(ids)
        )

    def round_trip(self, text: ColumnOrName) -> Column:
        """Encode and decode in a single UDF call, returning a struct of token `ids` and `decoded` bytes."""
        codec = self._codec

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = codec().encode(texts)
            return pa.StructArray.from_arrays(
                [ids, codec().decode(ids)], ["ids", "decoded"]
            )

        return make_batch_udf(encode_and_decode, "ids array<int>, decoded binary")(
            sanitize_text(text)
        )


def read_ranks(path: str) -> dict[bytes, int]:
    """Read the token-to-rank mapping. Every single byte must be a token, and ranks must be unique."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    ranks.pop(b"", None)
    if len(set(ranks.values())) < len(ranks) or any(
        bytes([byte]) not in ranks for byte in range(256)
    ):
        raise ValueError(f"{path} lacks a single byte or repeats a rank.")
    return ranks


def build_sentencepiece_model(ranks: Mapping[bytes, int]) -> bytes:
    """Build a serialised SentencePiece BPE model with the tokens in rank order, followed by `<unk>`."""
    tokens = sorted(ranks, key=ranks.get)
    pieces = [
        _encode_message(
            _PIECE_FIELDS, piece=_bytes_to_chars(token), score=-float(ranks[token])
        )
        for token in tokens
    ]
    pieces.append(
        _encode_message(_PIECE_FIELDS, piece="<unk>", type=_UNKNOWN_PIECE_TYPE)
    )
    trainer = _encode_message(
        _TRAINER_FIELDS,
        model_type=_BPE_MODEL_TYPE,
        vocab_size=len(pieces),
        unk_id=len(ranks),
    )
    normalizer = _encode_message(
        _NORMALIZER_FIELDS,
        name="identity",
        add_dummy_prefix=False,
        remove_extra_whitespaces=False,
        escape_whitespaces=False,
    )
    encoded_pieces = b"".join(
        _encode_message(_MODEL_FIELDS, pieces=piece) for piece in pieces
    )
    return encoded_pieces + _encode_message(
        _MODEL_FIELDS, trainer_spec=trainer, normalizer_spec=normalizer
    )


class _Codec:
    def __init__(self, vocabulary: tuple[bytes, list[int]], pattern: str) -> None:
        model, ranks = vocabulary
        self._processor = SentencePieceProcessor(model_proto=model)
        self._pattern = regex.compile(pattern)
        self._cache = WordCache(self._encode_pre_tokens)
        self._ranks = np.array(ranks, np.int32)

        pieces = self._processor.id_to_piece(list(range(len(ranks))))
        self._piece_numbers = {piece: piece_id for piece_id, piece in enumerate(pieces)}
        tokens_by_rank = {
            rank: piece.translate(_CHAR_TO_BYTE).encode("latin-1")
            for rank, piece in zip(ranks, pieces)
        }
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(ranks[-1] + 1)), pa.large_binary()
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        pre_tokens = [
            pa.array(self._pre_tokens(text), pa.string()) for text in texts.to_pylist()
        ]
        piece_ids, offsets = self._cache.encode(
            pa.concat_arrays(pre_tokens),
            lengths_to_offsets([len(row) for row in pre_tokens]),
        )
        return pa.ListArray.from_arrays(offsets, self._ranks[piece_ids])

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        if tokens.null_count:
            raise ValueError(f"{tokens.null_count} ids are not in the vocabulary.")
        data, offsets = flatten_bytes(tokens)
        return binary_array(
            data,
            offsets[
                lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
            ],
        )

    def _pre_tokens(self, text: str) -> list[str]:
        if self._pattern.groups:
            return [match.group() for match in self._pattern.finditer(text)]
        return self._pattern.findall(text)

    def _encode_pre_tokens(self, pre_tokens: list[str]) -> list[list[int]]:
        """Encode pre-tokens as piece ids. An exact vocabulary match is used even if no merge sequence produces it."""
        mapped_tokens = [
            _bytes_to_chars(pre_token.encode()) for pre_token in pre_tokens
        ]
        merged_ids = self._processor.encode(mapped_tokens, num_threads=1)
        exact_ids = map(self._piece_numbers.get, mapped_tokens)
        return [
            piece_ids if exact_id is None else [exact_id]
            for exact_id, piece_ids in zip(exact_ids, merged_ids)
        ]


def _bytes_to_chars(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHAR)


def _encode_message(
    field_numbers: Mapping[str, int], **fields: bytes | str | float
) -> bytes:
    """Encode fields in the Protocol Buffers wire format."""
    parts = []
    for name, value in fields.items():
        tag = field_numbers[name] << 3
        if isinstance(value, float):
            parts += [_encode_varint(tag | 5), struct.pack("<f", value)]
        elif isinstance(value, int):
            parts += [_encode_varint(tag), _encode_varint(value)]
        else:
            payload = value.encode() if isinstance(value, str) else value
            parts += [_encode_varint(tag | 2), _encode_varint(len(payload)), payload]
    return b"".join(parts)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
