"""Tests for minimax sharding, checked against an exhaustive search of shard boundaries."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations, pairwise

import pytest
from pyspark.sql.functions import upper

from siteledger.llm import sharding
from siteledger.llm.queries import document_shards
from siteledger.llm.sharding import assign_shards, minimax_cuts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
    write_documents,
)
from tests.support import make_df, get_physical_plan, tuples


def optimal_max_shard_size(sizes: list[int], num_shards: int) -> int:
    *end_offsets, total = accumulate(sizes)
    return min(
        max_shard_size([*boundaries, total])
        for boundaries in combinations(
            end_offsets, min(num_shards - 1, len(end_offsets))
        )
    )


def max_shard_size(boundaries: list[int]) -> int:
    return max(end - start for start, end in pairwise([0, *boundaries]))


def validate_and_get_shard_sizes(sharded_df) -> list[int]:
    """Assert that each shard's slots are contiguous and return the shard sizes."""
    sizes_by_shard = defaultdict(list)
    for shard, slot, size in tuples(sharded_df, "shard", "slot", "size"):
        assert slot == len(sizes_by_shard[shard])
        sizes_by_shard[shard].append(size)
    return [sum(sizes_by_shard[shard]) for shard in range(len(sizes_by_shard))]


@pytest.mark.parametrize("seed, shards", [(1, 1), (2, 2), (3, 4), (4, 4), (5, 5)])
def test_boundaries_minimize_max_shard_size(spark, monkeypatch, seed, shards):
    monkeypatch.setattr(sharding, "ENDS_PER_FETCH", 3)
    rng = random.Random(seed)
    sizes = [rng.randint(1, 10 ** rng.randint(1, 4)) for _ in range(36)]
    boundaries = minimax_cuts(make_df(spark, end=list(accumulate(sizes))), shards)
    assert (
        set(boundaries) <= set(accumulate(sizes))
        and len(boundaries) <= shards
        and boundaries[-1] == sum(sizes)
    )
    assert max_shard_size(boundaries) == optimal_max_shard_size(sizes, shards)


def test_oversized_group_is_not_split_and_other_shards_are_balanced(
    spark, as_on_a_cluster
):
    groups = [*range(200), *[200] * 500, *range(201, 301)]
    sharded_df = assign_shards(
        make_df(spark, doc_id=range(800), group=groups, size=[1] * 800),
        4,
        "size",
        "group",
    )
    assert validate_and_get_shard_sizes(sharded_df) == [100, 100, 500, 100]
    assert [
        doc_id for *_, doc_id in tuples(sharded_df, "shard", "slot", "doc_id")
    ] == list(range(800))


def test_handles_nulls_duplicate_rows_and_conflicting_columns(spark):
    input_df = make_df(
        spark,
        doc_id=[1, 1, None, 2],
        topic=["a", "a", "b", None],
        weight=[5, 5, None, -3],
    )
    conflicting_df = with_conflicting_columns(
        input_df, "shard", "number", "first_number"
    )
    sharded_df = assign_shards(conflicting_df, 8, "weight", upper("topic"))
    assert tuples(sharded_df.drop("shard", "slot")) == tuples(
        conflicting_df.drop("shard")
    )
    assert tuples(sharded_df, "topic", "shard", "slot") == [
        (None, 0, 0),
        ("a", 1, 0),
        ("a", 1, 1),
        ("b", 2, 0),
    ]


def test_handles_empty_table_and_rejects_zero_shards(spark, tmp_path):
    assert tuples(document_shards(spark, write_documents(tmp_path, []))) == []
    with pytest.raises(ValueError, match="at least one"):
        assign_shards(spark.range(1), 0, "id", "id", "id")


def test_query_balances_bytes_and_colocates_duplicates_without_python_udfs(
    spark, tmp_path
):
    rng = random.Random(6)
    texts = [
        *EDGE_CASE_TEXTS,
        *rng.choices(
            [generate_text(rng, rng.randint(1, 90)) for _ in range(700)], k=1_000
        ),
    ]
    sharded_df = document_shards(spark, write_documents(tmp_path, texts))
    assert not any(
        keyword in get_physical_plan(sharded_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )

    encoded_texts = [(text or "").encode() for text in texts]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in enumerate(encoded_texts)
    ]
    assert (
        tuples(sharded_df, "doc_id", "size", "text_crc32", "law", "grown_shard")
        == expected
    )
    text_shard_pairs = {
        (encoded_texts[doc_id], shard)
        for doc_id, shard in tuples(sharded_df, "doc_id", "shard")
    }
    assert set(Counter(text for text, _ in text_shard_pairs).values()) == {1}
    sizes = validate_and_get_shard_sizes(sharded_df)
    assert len(sizes) == 8 and max(sizes) < 1.05 * sum(sizes) / 8
