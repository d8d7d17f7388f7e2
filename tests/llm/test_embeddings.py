"""Tests for near-duplicate embedding detection, using brute-force cosine similarity as the reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from siteledger.llm import buckets
from siteledger.llm.embeddings import (
    TARGET_RANDOM_COLLISIONS,
    embedding_components,
    choose_hash_bits,
    required_table_count,
)
from siteledger.llm.queries import vector_components
from siteledger.llm.words import generate_hash_multipliers
from tests.llm.brute_force import cluster_linked_items
from tests.llm.corpus import with_conflicting_columns
from tests.support import read_input_rows, get_test_data_dir, tuples

VECTORS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)


def make_vectors_df(spark, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(VECTORS_SCHEMA.names, row)) for row in rows], VECTORS_SCHEMA
        )
    )


def expected_components(rows, threshold: float = 0.98) -> list[tuple]:
    def is_near_duplicate(left, right) -> bool:
        (_, a, left_label), (_, b, right_label) = left, right
        return (
            left_label == right_label
            and math.sumprod(a, b) / (math.hypot(*a) * math.hypot(*b)) >= threshold
        )

    return [
        (vec_id, n_links, component_id, vec_id == component_id)
        for vec_id, component_id, n_links in cluster_linked_items(
            rows, is_near_duplicate
        )
    ]


def generate_vector_clusters() -> list[tuple]:
    """Generate clusters near the cosine threshold, a large cluster with a dense core, exact duplicates and an arc."""
    rng = np.random.default_rng(1)
    centroids = np.repeat(rng.standard_normal((21, 32)), [150, *[8] * 20], axis=0)
    noise_scales = np.repeat([0.06, 0.14], [70, len(centroids) - 70])[:, None]
    points = (centroids + noise_scales * rng.standard_normal(centroids.shape)).tolist()
    arc = [[math.cos(step / 6), math.sin(step / 6), *[0.0] * 30] for step in range(30)]
    labelled = [(point, int(rng.integers(2))) for point in points + points[:1] * 40] + [
        (point, 0) for point in arc
    ]
    return [
        (vec_id, *labelled[index])
        for vec_id, index in enumerate(rng.permutation(len(labelled)))
    ]


def test_components_and_link_counts_match_brute_force(spark):
    assert tuples(
        embedding_components(make_vectors_df(spark, generate_vector_clusters()))
    ) == expected_components(generate_vector_clusters())


def test_tiles_skewed_buckets_without_missing_or_duplicate_links(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(buckets, "BLOCK_ROWS", 16)
    components_df = embedding_components(
        make_vectors_df(spark, generate_vector_clusters()), threshold=0.97, bits=12
    )
    assert tuples(components_df) == expected_components(
        generate_vector_clusters(), 0.97
    )


def test_query_matches_brute_force_with_injected_near_duplicates(spark, tmp_path):
    rows = [
        (row["vec_id"], row["embedding"], row["label"])
        for row in read_input_rows(get_test_data_dir("sf0.001"), "embeddings")
    ]
    noise = np.random.default_rng(2).normal(0, 0.025, (100, len(rows[0][1])))
    rows += [
        (len(rows) + vec_id, (vector + row_noise).tolist(), label)
        for (vec_id, vector, label), row_noise in zip(rows, noise)
    ]
    make_vectors_df(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    expected = expected_components(rows)
    assert 20 < sum(not is_kept for *_, is_kept in expected) < 80
    assert tuples(vector_components(spark, str(tmp_path))) == expected


def generate_correlated_vectors(count: int) -> np.ndarray:
    """Generate vectors with a common mean direction and pairwise cosine similarity of about 0.8."""
    return np.random.default_rng(count).normal(2, 1, (count, 64))


@pytest.mark.parametrize("count", [4_000, 16_000])
def test_collisions_per_vector_stay_bounded_as_correlated_input_grows(spark, count):
    vectors = generate_correlated_vectors(count)
    bits = choose_hash_bits(
        make_vectors_df(
            spark,
            [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())],
        ),
        0.98,
        1e-6,
    )
    rng, collisions = np.random.default_rng(0), 0
    for _ in range(required_table_count(0.98, bits, 1e-6)):
        sign_bits = (
            vectors.astype(np.float32) @ rng.standard_normal((64, bits), np.float32) > 0
        )
        _, bucket_sizes = np.unique(
            np.packbits(sign_bits, axis=1)
            @ generate_hash_multipliers(math.ceil(bits / 8), "test"),
            return_counts=True,
        )
        collisions += bucket_sizes @ (bucket_sizes - 1)
    assert collisions / count < 3 * TARGET_RANDOM_COLLISIONS


def test_correlated_vector_links_match_brute_force(spark):
    vectors = generate_correlated_vectors(300)
    perturbed = vectors[:60] + np.random.default_rng(1).normal(0, 0.45, (60, 64))
    rows = [
        (vec_id, vector, 0)
        for vec_id, vector in enumerate(np.vstack([vectors, perturbed]).tolist())
    ]
    assert tuples(
        embedding_components(make_vectors_df(spark, rows), bits=48)
    ) == expected_components(rows)


def test_handles_edge_case_vectors_null_and_duplicate_ids_and_conflicting_columns(
    spark,
):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    unmatched = [
        ([1.0, 2.0], None),
        ([1.0, 2.0], None),
        ([1.0, 2.0], 2),
        ([1.0, 2.0, 0.0], 1),
    ]
    singletons = [*((vector, 1) for vector in invalid_vectors * 2), *unmatched]
    collinear = [
        (None, [1.0, 2.0]),
        (50, [1e300, 2e300]),
        (51, [1e-300, 2e-300]),
        (51, [1e-300, 2e-300]),
    ]
    rows = [
        *((vec_id, *row) for vec_id, row in enumerate(singletons)),
        *((*row, 1) for row in collinear),
    ]
    vectors_df = with_conflicting_columns(
        make_vectors_df(spark, rows), "kept", "n_links", "sketch", "code"
    )
    assert tuples(embedding_components(vectors_df)) == [
        (None, 3, 50, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(len(singletons))),
        (50, 3, 50, True),
        *[(51, 3, 50, False)] * 2,
    ]


def test_empty_input_returns_no_rows(spark):
    assert tuples(embedding_components(make_vectors_df(spark, []))) == []


def test_required_table_count_is_minimal():
    table_miss_probability = 1 - (1 - math.acos(0.98) / math.pi) ** 24
    n_tables = required_table_count(0.98, 24, 1e-6)
    assert (
        table_miss_probability**n_tables
        <= 1e-6
        < table_miss_probability ** (n_tables - 1)
    )
    assert required_table_count(1.0, 24, 1e-6) == 1
