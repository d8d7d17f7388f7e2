"""Tests for round-based sequence packing, using sequential best-fit decreasing as the reference."""

import random
import zlib
from collections import defaultdict

import pytest

from siteledger.llm.packing import assemble_sequences, pack, pack_documents
from siteledger.llm.queries import PACKING_VOCABULARY, packed_pieces
from siteledger.llm.tokens import vocabulary_path
from tests.llm.brute_force import best_fit_decreasing, packed_ids, encode_full_text
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    to_dicts,
    make_df,
    read_input_rows,
    settings,
    get_test_data_dir,
    tuples,
)

RNG = random.Random(1)
LENGTHS = {
    "any": [RNG.randint(1, 200) for _ in range(2_000)],
    "short": [RNG.randint(1, 12) for _ in range(3_000)],
    "around a third": [RNG.randint(55, 80) for _ in range(1_000)],
    "a third of one length": [
        RNG.choice([7, RNG.randint(1, 200), RNG.randint(1, 60)]) for _ in range(2_000)
    ],
    "all equal": [3] * 1_000,
    "all full": [200] * 10,
}


def make_chunks_df(spark, lengths):
    return make_df(
        spark, doc_id=range(len(lengths)), piece=[0] * len(lengths), length=lengths
    )


def validate_and_count_sequences(packed, capacity: int) -> int:
    """Assert that sequence IDs and offsets are contiguous and chunks fit the capacity, then return the sequence count."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in tuples(
        packed, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id] <= capacity - length
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@pytest.mark.parametrize("lengths", LENGTHS.values(), ids=LENGTHS)
def test_packs_all_chunks_about_as_efficiently_as_best_fit_decreasing(spark, lengths):
    packed = pack(make_chunks_df(spark, lengths), 200).toArrow()
    assert tuples(packed, "doc_id", "length") == list(enumerate(lengths))
    assert (
        validate_and_count_sequences(packed, 200)
        <= 1.01 * best_fit_decreasing(lengths, 200) + 1
    )


def test_assigns_chunk_to_best_fitting_sequence(spark):
    sequence_id_by_length = dict(
        tuples(
            pack(make_chunks_df(spark, [90, 70, 55, 45, 28, 9]), 100),
            "length",
            "sequence_id",
        )
    )
    assert [sequence_id_by_length[length] for length in (9, 28, 45)] == [
        sequence_id_by_length[length] for length in (90, 70, 55)
    ]


def test_tie_breaking_is_independent_of_partitioning(spark):
    chunks_df = make_chunks_df(spark, [60, 40, 30] * 40)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        repartitioned_rows = tuples(pack(chunks_df.repartition(5), 100))
    assert tuples(pack(chunks_df.coalesce(1), 100)) == repartitioned_rows


def test_handles_nulls_duplicate_rows_and_conflicting_columns(spark):
    chunks_df = make_df(
        spark,
        doc_id=[1, 1, None, 2, 3],
        piece=[0, 0, None, 0, 0],
        length=[6, 6, 4, None, 0],
    )
    conflicting_df = with_conflicting_columns(chunks_df, "offset", "place", "host")
    packed_df = pack(conflicting_df, 10)
    assert tuples(packed_df.drop("sequence_id", "offset")) == tuples(
        conflicting_df.drop("offset")
    )
    assert validate_and_count_sequences(packed_df.filter("length > 0"), 10) == 2
    assert (
        tuples(packed_df.filter("doc_id > 1"), "sequence_id", "offset")
        == [(None, None)] * 2
    )


def test_rejects_chunk_longer_than_capacity(spark):
    with pytest.raises(ValueError, match="1 pieces are longer"):
        pack(make_chunks_df(spark, [5, 11]), 10)


def test_empty_input_returns_no_sequences(spark):
    packed_df = pack_documents(
        make_documents_df(spark, []), vocabulary_path(PACKING_VOCABULARY)
    )
    assert tuples(assemble_sequences(packed_df)) == []


def test_assembled_sequences_contain_every_document(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(random.Random(2), 900)]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, enumerate(texts)), "ids", "length", "piece"
    )
    packed_df = pack_documents(
        documents_df, vocabulary_path(PACKING_VOCABULARY), capacity=64
    )
    sequences = {
        row["sequence_id"]: row for row in to_dicts(assemble_sequences(packed_df))
    }
    reassembled = defaultdict(bytes)
    for doc_id, _, sequence_id, offset, length in tuples(
        packed_df, "doc_id", "piece", "sequence_id", "offset", "length"
    ):
        assert (doc_id, offset) in zip(
            sequences[sequence_id]["doc_ids"], sequences[sequence_id]["offsets"]
        )
        reassembled[doc_id] += sequences[sequence_id]["ids"][
            4 * offset : 4 * (offset + length)
        ]
    assert list(reassembled.values()) == [
        packed_ids(encode_full_text(text, PACKING_VOCABULARY)) for text in texts
    ]


def test_query_packs_all_documents_close_to_lower_bound(spark):
    data_dir = get_test_data_dir("sf0.01")
    encoded = {
        row["doc_id"]: encode_full_text(row["text"], PACKING_VOCABULARY)
        for row in read_input_rows(data_dir, "documents")
    }
    expected = [
        (
            doc_id,
            start // 2048,
            start,
            len(chunk := ids[start : start + 2048]),
            zlib.crc32(packed_ids(chunk)),
        )
        for doc_id, ids in sorted(encoded.items())
        for start in range(0, len(ids), 2048)
    ]
    packed = packed_pieces(spark, data_dir).toArrow()
    assert tuples(packed, "doc_id", "piece", "start", "length", "ids_crc32") == expected
    assert (
        validate_and_count_sequences(packed, 2048)
        <= 1.01 * sum(map(len, encoded.values())) / 2048
    )
