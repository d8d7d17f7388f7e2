"""Tests for seed-and-extend passage deduplication, checked against a brute-force lookup of every window."""

import random

import duckdb
import pyarrow as pa
import pytest

from siteledger.llm import repeats
from siteledger.llm.queries import repeated_passages
from siteledger.llm.repeats import assign_addresses, remove_repeats
from siteledger.llm.tables import read_documents
from siteledger.plans.sql import build_sql
from tests.llm.brute_force import find_duplicate_positions, split_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    generate_text,
    with_conflicting_columns,
    write_documents,
)
from tests.support import (
    assert_same_rows,
    to_dicts,
    sort_rows,
    get_physical_plan,
    settings,
    get_test_data_dir,
    tuples,
)


def generate_overlapping_texts(seed: int) -> list[str | None]:
    """Generate texts that mix shared passages of varying length, boilerplate, and runs of only two distinct words."""
    rng = random.Random(seed)
    shared_words = generate_words(rng, 1_500)
    boilerplate = generate_words(rng, 25)

    def generate_segment() -> list[str]:
        start = rng.randrange(len(shared_words))
        length = rng.choice([3, 11, 12, 13, 14, 20, 60])
        new_words = generate_words(rng, length)
        repetitive_words = rng.choices("ab", [9, 1], k=length)
        return rng.choice(
            [shared_words[start : start + length]] * 3
            + [new_words, repetitive_words, boilerplate[-length:]]
        )

    texts = [
        " ".join(word for _ in range(rng.randint(1, 6)) for word in generate_segment())
        for _ in range(150)
    ]
    return [
        *texts,
        *EDGE_CASE_TEXTS * 2,
        *texts[:1] * 30,
        f"{generate_text(rng, 30_000)} {' '.join(shared_words[-40:])}",
        "a " * 2_000,
    ]


def assert_dedup_matches_brute_force(deduplicated, rows, min_words: int = 13) -> None:
    actual = [
        (
            row["doc_id"],
            row["n_words"],
            row["n_removed"],
            split_words(row["text"]),
            spans_to_positions(row["repeats"]),
        )
        for row in to_dicts(deduplicated)
    ]
    expected = []
    for (doc_id, text), duplicate_positions in zip(
        rows, find_duplicate_positions(rows, min_words)
    ):
        retained_words = [
            word
            for position, word in enumerate(split_words(text))
            if position not in duplicate_positions
        ]
        expected.append(
            (
                doc_id,
                len(retained_words) + len(duplicate_positions),
                len(duplicate_positions),
                retained_words,
                sorted(duplicate_positions),
            )
        )
    assert sort_rows(actual) == sort_rows(expected)


def spans_to_positions(spans: list[dict]) -> list[int]:
    assert all(a["end"] < b["start"] for a, b in zip(spans, spans[1:]))
    return [
        position for span in spans for position in range(span["start"], span["end"])
    ]


@pytest.mark.parametrize(
    "least_words, anchor_words", [(13, 7), (50, 20), (4, 4), (5, 1)]
)
def test_removed_words_match_brute_force(spark, least_words, anchor_words):
    texts = generate_overlapping_texts(1)
    rows = list(
        zip(random.Random(2).sample(range(-(10**12), 10**12), len(texts)), texts)
    )
    assert_dedup_matches_brute_force(
        remove_repeats(make_documents_df(spark, rows), least_words, anchor_words),
        rows,
        least_words,
    )


@pytest.mark.parametrize("crowd", [1, 3, 500])
def test_result_is_independent_of_hot_anchor_threshold_and_batch_size(
    spark, monkeypatch, crowd
):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    monkeypatch.setattr(repeats, "BYTES_PER_ADDRESS", 10_000)
    rows = list(enumerate(generate_overlapping_texts(crowd)))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}):
        assert_dedup_matches_brute_force(
            remove_repeats(make_documents_df(spark, rows)), rows
        )


def test_preserves_whitespace_in_retained_text(spark):
    rows = [
        (1, "one two three"),
        (2, " a\tb one\ntwo three\n c\n\nd\n"),
        (3, "e\n one two three\n"),
        (4, None),
    ]
    deduplicated_df = remove_repeats(make_documents_df(spark, rows), 3, 2)
    assert tuples(deduplicated_df, "doc_id", "text") == [
        rows[0],
        (2, " a\tb c\n\nd\n"),
        (3, "e"),
        (4, None),
    ]


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    rng = random.Random(3)
    rows = [
        (rng.choice([None, *range(20)]), text) for text in generate_overlapping_texts(4)
    ] * 2
    documents_df = with_conflicting_columns(
        make_documents_df(spark, rows), "n_words", "repeats", "doc", "records"
    )
    deduplicated_table = remove_repeats(documents_df).toArrow()
    assert_dedup_matches_brute_force(deduplicated_table, rows)
    passthrough_df = documents_df.drop("text", "n_words", "repeats")
    assert tuples(deduplicated_table, *passthrough_df.columns) == tuples(passthrough_df)


@pytest.mark.parametrize("hot_id", [None, 70])
def test_skewed_id_is_spread_across_partitions(spark, monkeypatch, hot_id):
    monkeypatch.setattr(repeats, "BYTES_PER_ADDRESS", 10_000)
    texts = generate_overlapping_texts(6)[:150]
    rows = [
        (index if index % 2 else hot_id, text) for index, text in enumerate(texts)
    ] + [(hot_id, texts[1])] * 150
    documents_df = with_conflicting_columns(
        make_documents_df(spark, rows), "owner", "rows", "bytes"
    )
    assigned_df, num_partitions = assign_addresses(documents_df)
    assert (
        max(
            row_count for _, row_count in tuples(assigned_df.groupBy("address").count())
        )
        < 2 * len(rows) / num_partitions
        < 100
    )
    assert_dedup_matches_brute_force(remove_repeats(documents_df), rows)


def test_handles_empty_table_and_rejects_oversized_anchor(spark):
    assert tuples(remove_repeats(make_documents_df(spark, []))) == []
    with pytest.raises(ValueError, match="anchor"):
        remove_repeats(make_documents_df(spark, []), 5, 6)


def test_query_matches_reference_sql(spark, tmp_path):
    for data_dir in (
        get_test_data_dir("sf0.001"),
        write_documents(tmp_path, generate_overlapping_texts(5)),
    ):
        with duckdb.connect() as conn:
            conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
            expected = conn.sql(build_sql("repeated_passages")).to_arrow_table()
        assert_same_rows(repeated_passages(spark, data_dir), expected)


def test_two_stage_shuffle_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BYTES_PER_ADDRESS", 10_000)
    monkeypatch.setattr(repeats, "MOST_DIRECT_ADDRESSES", 4)
    rows = list(enumerate(generate_overlapping_texts(7)))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}):
        assert_dedup_matches_brute_force(
            remove_repeats(make_documents_df(spark, rows)), rows
        )


def test_two_stage_shuffle_bounds_rows_per_batch_with_a_million_partitions():
    rng, num_hubs = random.Random(3), 101
    search = repeats._RepeatSearch(13, 7, addresses=1_000_003, hubs=num_hubs, crowd=8)
    text_batch = pa.record_batch(
        {
            "owner": range(20),
            "text": [generate_text(rng, 10_000).encode() for _ in range(20)],
        }
    )
    winnowed_batch = pa.concat_batches(list(search.winnow([text_batch])))
    single_hub_batch = pa.concat_batches([winnowed_batch[:1]] * 5)
    forwarded_batch = pa.concat_batches(list(search.forward([single_hub_batch])))
    assert len(winnowed_batch) == num_hubs and {
        partition_id % num_hubs
        for partition_id in forwarded_batch["address"].to_pylist()
    } == {0}
    assert len(forwarded_batch) == len(forwarded_batch["address"].unique())


def test_plan_avoids_hash_partitioning_and_shuffles_texts_once(spark, tmp_path):
    deduplicated_df = remove_repeats(
        read_documents(spark, write_documents(tmp_path, generate_overlapping_texts(4)))
    )
    deduplicated_df.collect()
    final_plan = get_physical_plan(deduplicated_df).partition("Initial Plan")[0]
    assert (
        "hashpartitioning" not in final_plan and final_plan.count("ReusedExchange") == 1
    )
