"""Tokenize text using a vocabulary file from the `tokenizers` library.

Token ids are packed into one binary value per text as little-endian unsigned 32-bit integers. Spark shuffles and stores
that as a single blob, and a trainer reads it with `numpy.frombuffer(ids, "<u4")`.
"""

import os
import re
import string
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, octet_length, posexplode
from tokenizers import Tokenizer

from siteledger.functions import ColumnOrName
from siteledger.llm.batches import (
    make_batch_udf,
    binary_array,
    flatten_bytes,
    lengths_to_offsets,
    cache_per_worker,
    sanitize_text,
)
from siteledger.llm.word_cache import WordCache

ID_TYPE = np.dtype("<u4")

_PROBE_TEXT = (
    "It's 12.50, isn't it?\n\nYes;  no:\tmaybe...\r\n  (Café) x!! The end.\nNext \n"
)

# Latin letters that are unchanged by Unicode normalisation.
_LETTERS = "".join(
    letter
    for letter in map(chr, [*range(0x80), *range(0xC0, 0x100)])
    if letter.isalpha()
)
_PLAIN_WORD = re.compile(f" ?[{_LETTERS}]+")


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return os.path.join(folder, name)


def token_ids(
    text: ColumnOrName, tokenizer_path: str, end_id: int = 0, by_word: bool = True
) -> Column:
    """Return the token ids of the full text, followed by `end_id`. A null or empty text yields only `end_id`.

    `by_word` encodes each distinct word once, which is many times faster. It gives the same ids for tokenizers
    that split before whitespace and punctuation, and raises `ValueError` if the ids differ on a probe text.
    """
    get_encoder = _broadcast_encoder(tokenizer_path, end_id, by_word)
    return make_batch_udf(
        lambda texts: binary_array(*get_encoder().encode(texts)), "binary"
    )(sanitize_text(text))


def token_count(ids: ColumnOrName) -> Column:
    """Return the number of token ids in a packed binary value."""
    return (octet_length(ids) / ID_TYPE.itemsize).cast("long")


def token_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    longest: int,
    end_id: int = 0,
    by_word: bool = True,
) -> DataFrame:
    """Split the `token_ids` of each row's `text` into pieces of `longest` ids. The last piece may be shorter.

    Returns only `doc_id`, `piece` (zero-based), `start` (the token offset in the document), `length` and `ids`.
    Every row yields at least one piece, even if its `doc_id` is null or duplicated.
    """
    if longest < 1:
        raise ValueError("A piece must hold at least one id.")
    get_encoder = _broadcast_encoder(tokenizer_path, end_id, by_word)
    split_udf = make_batch_udf(
        lambda texts: _split_into_pieces(*get_encoder().encode(texts), longest),
        "array<binary>",
    )
    pieces = documents.select(
        "doc_id", posexplode(split_udf(sanitize_text("text"))).alias("piece", "ids")
    )
    start = col("piece").cast("long") * longest
    return pieces.select(
        "doc_id",
        "piece",
        start.alias("start"),
        token_count("ids").alias("length"),
        "ids",
    )


class _Encoder:
    def __init__(self, definition: str, end_id: int, by_word: bool) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._cache = WordCache(self._encode_words) if by_word else None
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._stops = "".join(
            set(string.punctuation).difference("'", *added_tokens)
        ).encode()
        may_contain_added_token = any(
            _PLAIN_WORD.fullmatch(f"{token}a") for token in added_tokens
        )
        self._spelling = (
            None if may_contain_added_token else _plain_word_char_map(self._tokenizer)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with the end id after each text, and the per-text offsets."""
        if self._cache:
            ids, offsets = self._cache.encode(*_split_words(texts, self._stops))
        else:
            ids, offsets = self._encode_whole(texts)
        return np.insert(
            ids.astype(ID_TYPE, copy=False), offsets[1:], self._end_id
        ), offsets + np.arange(len(offsets))

    def agrees_with_whole_texts(self) -> bool:
        probe = pa.array([_PROBE_TEXT])
        return np.array_equal(self.encode(probe)[0][:-1], self._encode_whole(probe)[0])

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids_per_text = [
            np.array(self._encode_each([text])[0], ID_TYPE)
            for text in texts.to_pylist()
        ]
        return np.concatenate(ids_per_text), lengths_to_offsets(
            [len(ids) for ids in ids_per_text]
        )

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        """Encode each word. Plain words skip preprocessing, which costs five times as much as subword splitting."""
        if not self._spelling:
            return self._encode_each(words)
        non_plain = [word for word in words if not _PLAIN_WORD.fullmatch(word)]
        encoded = dict(zip(non_plain, self._encode_each(non_plain)))
        tokenize = self._tokenizer.model.tokenize
        return [
            (
                encoded[word]
                if word in encoded
                else [token.id for token in tokenize(word.translate(self._spelling))]
            )
            for word in words
        ]

    def _encode_each(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


def _plain_word_char_map(tokenizer: Tokenizer) -> dict[int, str] | None:
    """Map each plain-word character to its model input, or return None if preprocessing is not character-wise."""

    def preprocess(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    if not tokenizer.pre_tokenizer:
        return None
    char_map = {
        ord(character): "".join(preprocess(character)) for character in f" {_LETTERS}"
    }
    probes = (_LETTERS, f" {_LETTERS[::-1]}")
    return (
        char_map
        if all(preprocess(word) == [word.translate(char_map)] for word in probes)
        else None
    )


def _broadcast_encoder(
    tokenizer_path: str, end_id: int, by_word: bool
) -> Callable[[], _Encoder]:
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    if not _Encoder(definition, end_id, by_word).agrees_with_whole_texts():
        raise ValueError(
            f"{tokenizer_path} does not encode words independently; pass by_word=False."
        )
    return cache_per_worker(
        definition, partial(_build_encoder, end_id=end_id, by_word=by_word)
    )


def _build_encoder(definition: str, end_id: int, by_word: bool) -> _Encoder:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _Encoder(definition, end_id, by_word)


def _split_words(texts: pa.Array, delimiters: bytes) -> tuple[pa.Array, np.ndarray]:
    """Split the texts losslessly: after a word, between a letter and one of the `delimiters`, and after a lone LF."""
    data, text_offsets = flatten_bytes(texts)
    before, after = data[:-1], data[1:]
    ends_non_space = (before > 0x20) & (before < 0x7F)
    # No two-byte character from U+00C0 onwards is whitespace.
    ends_non_space[1:] |= (before[:-1] >= 0xC3) & (before[:-1] <= 0xDF)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    # U+00C0 to U+00FF are all letters, except the multiplication and division signs.
    is_letter[1:] |= (before == 0xC3) & (after | 0x20 != 0xB7)

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_non_space & _isin_bytes(after, b" \n") | is_letter[
        :-1
    ] & _isin_bytes(after, delimiters)
    is_boundary[1:-1] |= is_boundary[:-2] & (before == 0x0A) & is_letter[1:]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, text_offsets
    )


def _isin_bytes(data: np.ndarray, characters: bytes) -> np.ndarray:
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in characters for byte in range(256))), bool
    )


def _split_into_pieces(ids: np.ndarray, offsets: np.ndarray, longest: int) -> pa.Array:
    piece_counts = -(-np.diff(offsets) // longest)
    piece_offsets = lengths_to_offsets(piece_counts)
    piece_indices = np.arange(piece_offsets[-1]) - np.repeat(
        piece_offsets[:-1], piece_counts
    )
    starts = np.repeat(offsets[:-1], piece_counts) + piece_indices * longest
    return pa.ListArray.from_arrays(
        piece_offsets.astype(np.int32), binary_array(ids, np.append(starts, len(ids)))
    )
