"""Find near-duplicate embeddings with random-hyperplane locality-sensitive hashing (LSH).

A random hyperplane separates two vectors with probability angle / pi (Charikar, "Similarity estimation techniques
from rounding algorithms", 2002). Each hash table keys a vector by the signs of its random projections. Vectors that
collide in a table (see `buckets`) are verified by exact cosine similarity, then grouped into connected components.
"""

import math
from collections import defaultdict
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, concat, pmod, size, xxhash64

from siteledger.llm import buckets
from siteledger.llm.batches import make_batch_udf
from siteledger.session import materialize_sized

MIN_BITS = 24
EXTRA_BITS = 4

# Hash bits are added until random collisions per vector drop to the target, or the table limit would be exceeded.
MAX_TABLES = 2_000
TARGET_RANDOM_COLLISIONS = 32

# Approximate sample size for estimating collisions. The sample affects only cost, never which pairs qualify as links.
PLANNING_SAMPLE_SIZE = 1_000

_SKETCH_TYPE = pa.struct({"digest": pa.binary(), "code": pa.binary()})


def required_table_count(
    threshold: float, bits: int, false_negative_rate: float
) -> int:
    """Return how many tables of `bits` hyperplanes are needed to meet `false_negative_rate` at the threshold."""
    table_miss_prob = 1 - (1 - math.acos(threshold) / math.pi) ** bits
    return (
        math.ceil(math.log(false_negative_rate) / math.log(table_miss_prob))
        if table_miss_prob
        else 1
    )


def choose_hash_bits(
    vectors: DataFrame, threshold: float, false_negative_rate: float
) -> int:
    """Choose the number of hyperplanes per table that keeps random collisions rare.

    Vectors that share a direction, as many embeddings do, agree on far more than half of all hyperplanes, so the number
    is estimated from sampled angles within each label. Pairs within twice the threshold angle do not count as unrelated.
    """
    n_rows = vectors.count()
    unrelated_range = (min(2 * math.acos(threshold), math.pi / 2), math.pi)
    is_sampled = (
        pmod(xxhash64("vec_id", "embedding"), max(n_rows, 1)) < PLANNING_SAMPLE_SIZE
    )
    sample = (
        vectors.filter(is_sampled)
        .select("label", "embedding")
        .take(2 * PLANNING_SAMPLE_SIZE)
    )
    pair_counts, bin_edges = np.histogram(
        _pairwise_angles_by_group(sample), 1_000, unrelated_range
    )

    def estimate_collisions(bits: int) -> float:
        miss_prob = (1 - (1 - bin_edges[1:] / math.pi) ** bits) ** required_table_count(
            threshold, bits, false_negative_rate
        )
        return pair_counts @ (1 - miss_prob) * n_rows / max(len(sample), 1) ** 2

    bits = max(MIN_BITS, n_rows.bit_length() + EXTRA_BITS)
    while (
        estimate_collisions(bits) > TARGET_RANDOM_COLLISIONS
        and required_table_count(threshold, bits + 1, false_negative_rate) <= MAX_TABLES
    ):
        bits += 1
    return bits


def embedding_components(
    vectors: DataFrame,
    threshold: float = 0.98,
    bits: int | None = None,
    false_negative_rate: float = 1e-6,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicate vectors, returning `vec_id`, `n_links`, `component_id` and `kept` for each input row.

    Two rows are linked if they have the same `label` and `embedding` dimension, and a double-precision cosine
    similarity of at least `threshold`. Identical vectors and duplicate rows are linked too. A row has no links if its
    label is null, or its vector is null, empty, zero or has a null or non-finite element. Each component is identified
    by its lowest id, which is marked `kept`; null ids sort last. Other columns are ignored, and empty input gives
    empty output. `bits` defaults to the result of `choose_hash_bits`; `false_negative_rate` holds for any value.
    """
    bits = bits or choose_hash_bits(vectors, threshold, false_negative_rate)
    tables = required_table_count(threshold, bits, false_negative_rate)
    sketch_udf = make_batch_udf(
        partial(_compute_sketches, tables=tables, bits=bits, seed=seed),
        "digest binary, code binary",
    )
    sketched = vectors.select(
        "vec_id", "label", "embedding", sketch_udf("embedding").alias("sketch")
    )
    sketches = materialize_sized(
        sketched.select(
            buckets.row_key("vec_id", "label", "embedding").alias("key"),
            concat("sketch.digest", col("label").cast("string").cast("binary")).alias(
                "digest"
            ),
            xxhash64("label", size("embedding")).alias("scope"),
            "sketch.code",
            (size("embedding") * 8).alias("bytes"),
            "embedding",
        )
    )
    nodes = buckets.deduplicate_sketches(sketches)
    members = buckets.bucket_members(nodes, tables, math.ceil(bits / 8))
    contents = members.filter("is_first").withColumnRenamed("embedding", "content")
    cliques = buckets.find_cliques(contents, _AngularBall(threshold))
    tiles = buckets.deal_into_tiles(members, cliques).drop("key")
    link_counts = buckets.map_tiles(
        tiles,
        partial(_verify_candidates, tables=tables, threshold=threshold),
        buckets.LINK_COUNTS_SCHEMA,
    )
    return buckets.assign_components(sketches, nodes, link_counts, cliques).select(
        col("key.id").alias("vec_id"),
        "n_links",
        col("first.id").alias("component_id"),
        (col("key") == col("first")).alias("kept"),
    )


def _pairwise_angles_by_group(sample: list[Row]) -> np.ndarray:
    """Return the pairwise angles between sampled vectors with the same label and dimension."""
    groups, cosines = defaultdict(list), [np.zeros(0)]
    for label, vector in sample:
        if label is not None and vector:
            groups[label, len(vector)].append(vector)
    for matrix in (np.array(group, np.float64) for group in groups.values()):
        if len(valid_vectors := matrix[_is_finite_nonzero(matrix)]):
            unit_vectors = _unit_vectors(valid_vectors)
            cosines.append((unit_vectors @ unit_vectors.T).ravel())
    return np.arccos(np.concatenate(cosines).clip(-1, 1))


@dataclass(frozen=True)
class _AngularBall:
    """A ball under angular distance, centred on a sum of unit vectors."""

    threshold: float

    def centre_of(self, vectors: list[list[float]]) -> bytes:
        return _unit_vectors(vectors).sum(axis=0).tobytes()

    def holds(self, centre: bytes, vector: list[float]) -> bool:
        centre_vector = np.frombuffer(centre)
        min_cosine = math.cos(math.acos(self.threshold) / 2) + 1e-12
        return bool(
            _unit_vectors([vector])[0] @ centre_vector
            > min_cosine * np.linalg.norm(centre_vector)
        )


def _unit_vectors(vectors: list[list[float]] | np.ndarray) -> np.ndarray:
    matrix = _rescale_rows(np.array(vectors))
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _is_finite_nonzero(matrix: np.ndarray) -> np.ndarray:
    return np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)


def _as_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert vectors of equal dimension to a float64 matrix. Null elements become NaN, and -0.0 becomes 0.0."""
    return (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(np.float64)
        .reshape(len(vectors), -1)
        + 0.0
    )


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to avoid overflow or underflow when squaring, without changing any cosine."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _compute_sketches(vectors: pa.Array, tables: int, bits: int, seed: int) -> pa.Array:
    sketches = [(None, None)] * len(vectors)
    dims = vectors.value_lengths().fill_null(0).to_numpy()
    for dim in set(dims.tolist()) - {0}:
        rows = np.flatnonzero(dims == dim)
        matrix = _as_matrix(vectors.take(rows))
        is_valid = _is_finite_nonzero(matrix)
        rows, matrix = rows[is_valid], matrix[is_valid]
        hyperplanes = np.random.default_rng([seed, dim]).standard_normal(
            (tables, dim, bits)
        )
        scaled = _rescale_rows(matrix)
        codes = np.hstack(
            [np.packbits(scaled @ projection > 0, axis=1) for projection in hyperplanes]
        )
        for row, vector, code in zip(rows, matrix, codes):
            sketches[row] = (xxhash.xxh3_128_digest(vector.tobytes()), code.tobytes())
    return pa.array(sketches, _SKETCH_TYPE)


def _verify_candidates(
    tile: pa.RecordBatch, tables: int, threshold: float
) -> pa.RecordBatch:
    a, b = buckets.candidate_pairs(tile, tables)
    matrix = _rescale_rows(_as_matrix(tile["embedding"]))
    dot_products = matrix @ matrix.T
    norms = np.sqrt(dot_products.diagonal())
    is_link = dot_products[a, b] / (norms[a] * norms[b]) >= threshold
    return buckets.count_links(tile, a[is_link], b[is_link])
