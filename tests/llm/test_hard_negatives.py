"""Tests for hard negative mining, using brute-force scoring as the reference. All vectors are synthetic."""

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from siteledger.llm import vector_blocks
from siteledger.llm.hard_negatives import mine_hard_negatives
from siteledger.llm.hilbert import hilbert_keys
from siteledger.llm.queries import hard_negative_triples
from siteledger.llm.vector_blocks import search_blocks, write_blocks
from tests.llm.brute_force import hard_negatives
from tests.llm.corpus import with_conflicting_columns
from tests.support import (
    assert_same_rows,
    make_df,
    read_input_rows,
    settings,
    get_test_data_dir,
)

EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.string()}
)


def make_embeddings_df(spark, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(EMBEDDINGS_SCHEMA.names, row)) for row in rows], EMBEDDINGS_SCHEMA
        )
    )


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
    keys = [key.tobytes() for key in hilbert_keys(cells, bits)]
    path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert len(set(keys)) == len(cells) and set(
        np.abs(np.diff(path, axis=0)).sum(axis=1)
    ) == {1}


@pytest.mark.parametrize("dimensions, step", [(2, 1 / 256), (3, 1 / 4), (70, 1 / 256)])
def test_triples_match_brute_force_across_blocks_and_batches(
    spark, monkeypatch, dimensions, step
):
    monkeypatch.setattr(vector_blocks, "BLOCK_ROWS", 16)
    monkeypatch.setattr(vector_blocks, "BATCH_VALUES", 20 * dimensions)
    rng = np.random.default_rng(dimensions)
    vectors = np.round(rng.normal(0.05, 0.3, (900, dimensions)) / step) * step
    vectors[::3] = vectors[0]
    rows = list(
        zip(
            rng.permutation(900).tolist(),
            vectors.tolist(),
            rng.choice(list("aaabc"), 900).tolist(),
        )
    )
    expected = hard_negatives(rows, anchor_every=20)
    assert len(expected) > 200
    assert_same_rows(
        mine_hard_negatives(make_embeddings_df(spark, rows), col("vec_id") % 20 == 0),
        expected,
    )


def test_zone_maps_prune_most_blocks_for_score_window(spark, monkeypatch):
    monkeypatch.setattr(vector_blocks, "BLOCK_ROWS", 16)
    points = np.random.default_rng(1).integers(-250, 250, (4_000, 2))
    vectors_df = make_df(
        spark,
        row=range(4_000),
        vec_id=range(4_000),
        label=["a"] * 4_000,
        vector=points.tolist(),
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        blocks = write_blocks(vectors_df)
    zone_maps = blocks.zone_maps.toArrow()
    scanned_blocks = []
    parquet_file = pq.ParquetFile(
        f"{blocks.uri.removeprefix('file:')}/{zone_maps['file'][0]}"
    )

    def read_block(block: int) -> pa.Table:
        scanned_blocks.append(block)
        return parquet_file.read_row_group(block)

    anchor = {
        "anchor": 0,
        "vec_id": -1,
        "label": "b",
        "vector": [30, 40],
        "windows": [{"low": 4_000, "high": 5_000}],
    }
    actual = search_blocks(
        pa.Table.from_pylist([anchor]), zone_maps, read_block, 5, same_label=False
    )
    assert (
        actual["score"].to_pylist()
        == sorted((score for score in points @ [30, 40] if score <= 5_000))[:-6:-1]
    )
    assert len(scanned_blocks) < 0.15 * len(zone_maps)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    valid_rows = [
        (0, [1, 0], "a"),
        (1, [1, 0.1], "a"),
        (2, [0.9, 0], "b"),
        (3, [0.9, 0.5], "b"),
        (4, [-1, 0], "a"),
    ]
    invalid_vectors = [
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
        [1e30, 0.0],
        None,
    ]
    rows = [
        *valid_rows,
        *valid_rows[:3],
        (0, [0.95, 0.0], "b"),
        *((10 + i, vector, "b") for i, vector in enumerate(invalid_vectors)),
        (None, [0.9, 0.0], "b"),
        (20, [0.9, 0.0], None),
        *((30 + i, [0.0] * 3, label) for i, label in enumerate("aab")),
        *((40 + i, [], label) for i, label in enumerate("aab")),
        *(
            (50 + i, [4e6 + 1 / 256, -i / 256, 1, 1], label)
            for i, label in enumerate("abab")
        ),
    ]
    vectors_df = with_conflicting_columns(
        make_embeddings_df(spark, rows),
        "vector",
        "anchor",
        "score",
        "is_anchor",
        "window",
    )
    assert_same_rows(
        mine_hard_negatives(vectors_df, col("vec_id") % 2 == 0),
        hard_negatives(rows, anchor_every=2),
    )


@pytest.mark.parametrize("rows", [[], [(1, [1.0], "a")], [(0, [1.0], "a")]])
def test_returns_no_triples_without_rows_anchors_or_positives(spark, rows):
    assert (
        mine_hard_negatives(
            make_embeddings_df(spark, rows), col("vec_id") == 0
        ).collect()
        == []
    )


def test_query_matches_brute_force_on_sample_embeddings(spark):
    rows = [
        (row["vec_id"], row["embedding"], row["label"])
        for row in read_input_rows(get_test_data_dir("sf0.1"), "embeddings")
    ]
    assert_same_rows(
        hard_negative_triples(spark, get_test_data_dir("sf0.1")),
        hard_negatives(rows, anchor_every=100),
    )
