"""Tests for token ID encoding, checked against full-text tokenization."""

import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from siteledger.llm import word_cache
from siteledger.llm.queries import FILE_VOCABULARY, PACKING_VOCABULARY
from siteledger.llm.tokens import token_ids, token_pieces, vocabulary_path
from tests.llm.brute_force import packed_ids, encode_full_text
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import read_input_rows, get_test_data_dir, tuples


@pytest.mark.parametrize("vocabulary", [FILE_VOCABULARY, PACKING_VOCABULARY])
def test_per_word_encoding_matches_full_text_encoding(spark, vocabulary):
    rng = random.Random(1)
    fragments = [
        *" \n\n\r\t.,!?|-'asT1éÖß×\xa0\x85̸́אΣ学=<",
        "'s",
        "'re",
        "<|endoftext|>",
        "  ",
    ]
    random_texts = ["".join(rng.choices(fragments, k=30)) for _ in range(1_500)]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *(
            row["text"]
            for row in read_input_rows(get_test_data_dir("sf0.001"), "documents")
        ),
    ]
    encoded_df = make_documents_df(spark, enumerate(texts)).select(
        "doc_id", token_ids("text", vocabulary_path(vocabulary))
    )
    for (_, ids), text in zip(tuples(encoded_df), texts, strict=True):
        assert ids == packed_ids(encode_full_text(text, vocabulary)), text


def test_context_dependent_tokenizer_requires_full_text_encoding(spark, tmp_path):
    tokenizer = Tokenizer.from_file(vocabulary_path(FILE_VOCABULARY))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(path := str(tmp_path / "tokenizer.json"))
    with pytest.raises(ValueError, match="by_word"):
        token_ids("text", path)
    encoded_df = make_documents_df(spark, [(1, "One, two.")]).select(
        token_ids("text", path, end_id=7, by_word=False)
    )
    assert tuples(encoded_df) == [
        (packed_ids([*tokenizer.encode("One, two.").ids, 7]),)
    ]


def test_splits_only_documents_exceeding_max_length(spark):
    texts = [None, "a " * 8, "a " * 9, "a " * 10, generate_text(random.Random(2), 40)]
    chunks_df = token_pieces(
        make_documents_df(spark, enumerate(texts)),
        vocabulary_path(PACKING_VOCABULARY),
        longest=10,
    )
    assert tuples(chunks_df) == [
        (
            doc_id,
            start // 10,
            start,
            len(ids[start : start + 10]),
            packed_ids(ids[start : start + 10]),
        )
        for doc_id, ids in enumerate(
            encode_full_text(text, PACKING_VOCABULARY) for text in texts
        )
        for start in range(0, len(ids), 10)
    ]


def test_word_cache_encodes_correctly_after_eviction(monkeypatch):
    monkeypatch.setattr(word_cache, "MOST_CACHE_BYTES", 2_000)
    rng, cache_misses = random.Random(3), []

    def encode_words(words: list[str]) -> list[list[int]]:
        cache_misses.extend(words)
        return [list(word.encode()) for word in words]

    cache = word_cache.WordCache(encode_words)
    for _ in range(30):
        words = ["the", *(str(rng.randrange(300)) for _ in range(30))]
        ids, offsets = cache.encode(pa.array(words), np.array([0, 1, len(words)]))
        assert (bytes(ids.tolist()).decode(), offsets.tolist()) == (
            "".join(words),
            [0, 3, len(ids)],
        )
    assert cache_misses.count("the") == 1 and len(set(cache_misses)) < len(cache_misses)


def test_vocabulary_path_requires_tokenizer_dir(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    assert vocabulary_path("a.json", "models") == "models/a.json"
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        vocabulary_path("a.json")
