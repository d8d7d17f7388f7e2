"""Tests for byte-level BPE on SentencePiece, using tiktoken as the reference."""

import base64
import hashlib
import random

import pytest
import tiktoken
from pyspark.errors import PythonException

from siteledger.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, read_ranks
from siteledger.llm.queries import MULTILINGUAL_RANKS, encoding_round_trips
from siteledger.llm.tokens import vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    write_documents,
)
from tests.support import make_df, read_input_rows, get_test_data_dir, tuples

SINGLE_BYTES = [bytes([byte]) for byte in range(256)]


def make_reference_encoder(path: str, pattern: str = SPLIT_PATTERN):
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=read_ranks(path), special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def write_ranks(path, tokens: list[bytes]) -> str:
    path.write_bytes(
        b"".join(
            b"%s %d\n" % (base64.b64encode(token), 2 * rank)
            for rank, token in enumerate(tokens)
        )
    )
    return str(path)


def test_query_matches_tiktoken_and_round_trips(spark, tmp_path):
    rng = random.Random(1)
    fragments = [*map(chr, range(0x250)), *"  \n\n ᠎  ▁　学🏫٣Ⅷ", "'s", "'LL", "<unk>"]
    random_texts = [
        "".join(rng.choices(fragments + [" "] * 150, k=40)) for _ in range(1_500)
    ]
    texts = [*EDGE_CASE_TEXTS * 2, *random_texts, generate_text(rng, 50_000)]
    texts += [
        row["text"]
        for row in read_input_rows(get_test_data_dir("sf0.001"), "documents")
    ]
    encode = make_reference_encoder(vocabulary_path(MULTILINGUAL_RANKS))

    def sha256_hex(text: str | None) -> str:
        return hashlib.sha256((text or "").encode()).hexdigest()

    actual = tuples(encoding_round_trips(spark, write_documents(tmp_path, texts)))
    for (_, *summary), text in zip(actual, texts, strict=True):
        assert summary == [
            len(encode(text)),
            sha256_hex(",".join(map(str, encode(text)))),
            sha256_hex(text),
        ], text


@pytest.mark.parametrize("pattern", [SPLIT_PATTERN, r"(a|b)+|[^ab]"])
def test_handles_rank_gaps_overlapping_merges_and_unreachable_tokens(
    spark, tmp_path, pattern
):
    path = write_ranks(
        tmp_path / "ranks",
        [b"aa", *SINGLE_BYTES, b"ba", b"ab", b"aaa", b"aab", b" a", b"bbbb"],
    )
    rng = random.Random(2)
    encode = make_reference_encoder(path, pattern)
    codec = ByteBpe(path, pattern)
    texts = [None, "bbbb", *("".join(rng.choices("aab ", k=12)) for _ in range(300))]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, enumerate(texts)), "ids"
    )
    encoded_df = documents_df.withColumn("ids", codec.encode("text"))
    expected = [
        (doc_id, encode(text), (text or "").encode())
        for doc_id, text in enumerate(texts)
    ]
    assert tuples(encoded_df.select("doc_id", "ids", codec.decode("ids"))) == expected


def test_decode_returns_bytes_and_rejects_unknown_ids(spark, tmp_path):
    codec = ByteBpe(write_ranks(tmp_path / "ranks", SINGLE_BYTES))
    decoded_df = make_df(spark, ids=[None, [], [2 * 0xC3]]).select(codec.decode("ids"))
    assert tuples(decoded_df) == [(b"",), (b"",), (b"\xc3",)]
    with pytest.raises(PythonException, match="4 ids are not in the vocabulary"):
        make_df(spark, ids=[[0, 1, -2, 512, None]]).select(
            codec.decode("ids")
        ).collect()


def test_rejects_vocabulary_with_missing_byte(tmp_path):
    with pytest.raises(ValueError, match="lacks a single byte"):
        read_ranks(write_ranks(tmp_path / "ranks", SINGLE_BYTES[1:]))


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert tuples(encoding_round_trips(spark, write_documents(tmp_path, []))) == []
