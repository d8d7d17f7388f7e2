"""Shared steps of the LSH similarity joins: bucket sketches, tile candidate pairs and find connected components.

A sketch table has the following columns:

    key      row identifier, see `row_key`
    digest   identical for exact duplicates; null for rows excluded from matching
    scope    blocking key; only rows with the same scope are compared
    code     signature bytes in equal-length bands; rows that match on a band share a bucket and are candidates
    bytes    memory needed to compare the row

Exact duplicates collapse into one node, so a group of them costs no more than one row. A bucket's lowest node is its
*leader*, and each node is shuffled once per distinct leader rather than once per band. A leader's members are split
into size-limited blocks, and each pair of blocks is a *tile* processed by one task. A pair of nodes is compared in
exactly one tile, under the leader of their first matching band. Tiles return link counts and a spanning forest, never
the pairs themselves.

Tiling bounds the work per task, but the pair count is still quadratic in the size of a *crowd*, an oversized bucket of
near duplicates. To reduce this, a centre is computed for each crowd. By the triangle inequality, all nodes within half
the distance threshold of the centre are linked. They form a *clique*, whose links are counted without pairwise
comparisons.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from siteledger.llm.batches import (
    make_batch_udf,
    flatten_bytes,
    limit_arrow_batches,
    run_offsets,
)
from siteledger.llm.prefilter import split_by_bloom_filter
from siteledger.llm.words import generate_hash_multipliers
from siteledger.operators.components import (
    find_component_roots,
    with_connected_component,
)
from siteledger.operators.picks import top_n_per_key
from siteledger.operators.skew import join_group_aggregates, lookup_join
from siteledger.session import materialize_sized, get_shuffle_partitions

# Block size limits. Blocks are smaller when there are few rows per task, so an oversized bucket still uses all tasks.
BLOCK_ROWS = 512
BLOCK_BYTES = 2**23

# Number of nodes sampled to compute a centre. A poor centre shrinks the clique but does not affect the results.
CENTRE_SAMPLE_SIZE = 15

TILE_COLUMNS = ["leader", "low", "high"]
LINK_COUNTS_SCHEMA = "node long, root long, links long"

_BAND_WEIGHTS = generate_hash_multipliers(256, "bands")
_BAND_BATCH_SIZE = 128


class Ball(Protocol):
    """A metric ball whose radius is half the distance threshold for a link."""

    def centre_of(self, contents: list) -> bytes:
        """Compute a central point for the given content values."""

    def holds(self, centre: bytes, content: Any) -> bool:
        """Check whether `content` is inside the ball around `centre`, with a safety margin."""


def row_key(id_column: str, *content_columns: str) -> Column:
    """Build a key that distinguishes rows even with null or duplicate ids, and sorts by id with nulls last."""
    # Cast to the type the key has once materialized. Joining on mismatched key types would add a second shuffle.
    key = struct(isnull(id_column), id_column, xxhash64(*content_columns))
    return key.cast("struct<unnamed: boolean, id: long, content: long>")


def deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    """Keep the lowest-key row per digest, adding a `node` id and the group's total row count as `copies`."""
    first_row = min_by(struct(*sketches.drop("digest").columns), "key").alias("first")
    deduped = (
        sketches.dropna(subset="digest")
        .groupBy("digest")
        .agg(first_row, count("*").alias("copies"))
    )
    node_id = monotonically_increasing_id().alias("node")
    return materialize_sized(deduped.select(node_id, "digest", "copies", "first.*"))


def bucket_members(nodes: DataFrame, num_bands: int, band_bytes: int) -> DataFrame:
    """Return one row per node and `leader` of its non-singleton buckets, with that leader's bands in `led`.

    `is_first` flags one row per node. `crowd` is the lowest leader among the node's buckets over `BLOCK_ROWS`, if any.
    """
    band_value = substring("code", col("band") * band_bytes + 1, lit(band_bytes))
    band_entries = nodes.withColumn(
        "band", explode(sequence(lit(0), lit(num_bands - 1)))
    ).select("node", "band", xxhash64("band", "scope", band_value).alias("bucket"))
    buckets = band_entries.groupBy("bucket").agg(
        F.min("node").alias("leader"), count("*").alias("size")
    )
    buckets = materialize_sized(buckets.filter("size > 1"))
    collisions = join_group_aggregates(
        split_by_bloom_filter(band_entries, buckets, "bucket")[0],
        buckets,
        ["bucket"],
        "size",
        spread_by=["node"],
    )
    # Each node has at most one row per band, so the remaining steps can all reuse a single shuffle by node.
    memberships = collisions.repartition("node").groupBy("node", "leader")
    memberships = memberships.agg(
        collect_list("band").alias("led"), F.max("size").alias("size")
    )
    leader = col("leader")
    node_window = Window.partitionBy("node")
    window_columns = {
        "is_first": leader == F.min(leader).over(node_window),
        "crowd": F.min(when(col("size") > BLOCK_ROWS, leader)).over(node_window),
    }
    return materialize_sized(
        memberships.withColumns(window_columns)
        .drop("size")
        .join(nodes.drop("digest", "scope"), "node")
    )


def find_cliques(contents: DataFrame, ball: Ball) -> DataFrame | None:
    """Return each `node` inside its crowd's ball, with `copies` and `clique`, or None if no bucket is oversized.

    `contents` must be materialized and have one row per member `node`, with its `copies`, `crowd` and `content`.
    """
    crowd_members = contents.dropna(subset="crowd")
    if crowd_members.isEmpty():
        return None
    sample = top_n_per_key(
        crowd_members, ["crowd"], [xxhash64("node")], CENTRE_SAMPLE_SIZE, "place"
    )
    centre_udf = make_batch_udf(
        lambda samples: pa.array(map(ball.centre_of, samples.to_pylist()), pa.binary()),
        "binary",
    )
    centres = materialize_sized(
        sample.groupBy("crowd").agg(centre_udf(collect_list("content")).alias("centre"))
    )

    in_ball_udf = make_batch_udf(
        lambda pairs: pa.array([ball.holds(**pair) for pair in pairs.to_pylist()]),
        "boolean",
    )
    clique_members = lookup_join(
        crowd_members, centres, ["crowd"], "inner", ["node"]
    ).filter(in_ball_udf(struct("centre", "content")))
    return materialize_sized(
        clique_members.select("node", "copies", col("crowd").alias("clique"))
    )


def deal_into_tiles(members: DataFrame, cliques: DataFrame | None) -> DataFrame:
    """Replicate each member to every tile it belongs to, adding `TILE_COLUMNS`, `block` and a nullable `clique`.

    A leader's largest clique (its core) is assigned to the last blocks, which are not paired with each other.
    """
    if cliques is None:
        members = members.withColumn("clique", lit(None).cast("long"))
    else:
        members = materialize_sized(
            members.join(cliques.drop("copies"), "node", "left")
        )
    block_rows = min(
        BLOCK_ROWS,
        max(members.count() // (2 * get_shuffle_partitions(members)), BLOCK_ROWS // 16),
    )
    block_fraction = least(
        greatest(col("bytes") / BLOCK_BYTES, lit(1 / block_rows)), lit(1)
    )
    clique_stats = members.groupBy("leader", "clique").agg(
        F.sum(block_fraction).alias("load"), count("*").alias("size")
    )
    clique_load = when(isnotnull("clique"), col("load"))
    block_counts = clique_stats.groupBy("leader").agg(
        max_by("clique", clique_load).alias("core"),
        ceil(zeroifnull(F.max(clique_load))).alias("core_blocks"),
        ceil(F.sum("load") - zeroifnull(F.max(clique_load))).alias("other_blocks"),
        F.sum("size").alias("size"),
    )
    block_counts = materialize_sized(
        block_counts.filter("core_blocks + other_blocks > 1")
    )
    members_with_counts = join_group_aggregates(
        members, block_counts, ["leader"], "size", "left", ["node"]
    )
    members_with_counts = members_with_counts.fillna(
        {"core_blocks": 0, "other_blocks": 1}
    )

    in_core = col("clique") == col("core")
    core_blocks = col("core_blocks")
    other_blocks = col("other_blocks")
    block = when(in_core, other_blocks + pmod(xxhash64("key"), core_blocks)).otherwise(
        pmod(xxhash64("key"), other_blocks)
    )
    num_tiles = when(in_core, other_blocks).otherwise(other_blocks + core_blocks)
    return (
        members_with_counts.filter(other_blocks > 0)
        .select(
            *members.columns,
            block.alias("block"),
            explode(sequence(lit(0), num_tiles - 1)).alias("partner"),
        )
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .drop("partner", "bytes", "is_first", "crowd")
    )


def map_tiles(
    df: DataFrame,
    tile_fn: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Apply `tile_fn` to the rows of each tile, sorted by `node`.

    Most tiles have only two rows, so they are sliced from large batches rather than sent to the worker individually.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            offsets = run_offsets(
                np.rec.fromarrays([batch[name].to_numpy() for name in TILE_COLUMNS])
            )
            pending = [batch[offsets[-2] :]]
            if results := [
                tile_fn(batch[start:end]) for start, end in pairwise(offsets[:-1])
            ]:
                yield pa.concat_batches(results)
        yield from map(tile_fn, pending)

    limit_arrow_batches(df.sparkSession)
    return (
        df.repartition(get_shuffle_partitions(df), *TILE_COLUMNS)
        .sortWithinPartitions(*TILE_COLUMNS, "node")
        .mapInArrow(process_partition, schema)
    )


def candidate_pairs(
    tile: pa.RecordBatch, num_bands: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the candidate pairs assigned to this tile."""
    signatures = flatten_bytes(tile["code"])[0].reshape(len(tile), num_bands, -1)
    band_hashes = signatures @ _BAND_WEIGHTS[: signatures.shape[2]]
    is_leader_band = np.zeros(band_hashes.shape, bool)
    is_leader_band[
        tile["led"].value_parent_indices().to_numpy(), tile["led"].flatten().to_numpy()
    ] = True

    block = tile["block"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    first_band = np.full((len(left), len(right)), -1)
    for start in reversed(range(0, num_bands, _BAND_BATCH_SIZE)):
        hash_batch = band_hashes[:, start : start + _BAND_BATCH_SIZE]
        band_matches = hash_batch[left, None] == hash_batch[right]
        first_band = np.where(
            band_matches.any(axis=2), start + band_matches.argmax(axis=2), first_band
        )
    clique = tile["clique"].fill_null(-1).to_numpy()
    needs_comparison = (clique[left, None] != clique[right]) | (clique[right] < 0)
    is_candidate = (
        needs_comparison & (first_band >= 0) & is_leader_band[left[:, None], first_band]
    )
    a, b = np.nonzero(np.triu(is_candidate, 1) if low == high else is_candidate)
    return left[a], right[b]


def count_links(tile: pa.RecordBatch, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """Aggregate the links between rows `a` and `b` into a `LINK_COUNTS_SCHEMA` batch.

    For each linked node, `root` is the lowest node in its component and `links` is the number of rows it links to.
    """
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = (
        np.bincount(a, copies[b], len(tile)) + np.bincount(b, copies[a], len(tile))
    ).astype(np.int64)
    linked_rows = np.flatnonzero(link_counts)
    roots = find_component_roots(a, b, len(tile))
    return pa.record_batch(
        {
            "node": nodes[linked_rows],
            "root": nodes[roots[linked_rows]],
            "links": link_counts[linked_rows],
        }
    )


def assign_components(
    sketches: DataFrame,
    nodes: DataFrame,
    link_counts: DataFrame,
    cliques: DataFrame | None,
) -> DataFrame:
    """Return each sketch's `key`, `digest` and `n_links`, with the lowest key in its connected component as `first`."""
    link_counts = materialize_sized(
        link_counts
        if cliques is None
        else link_counts.union(_count_clique_links(cliques))
    )
    degrees = link_counts.groupBy("node").agg(F.sum("links").alias("links"))
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    nodes_with_counts = nodes.join(degrees, "node", "left").select(
        "node", "digest", "key", "copies", n_links.alias("n_links")
    )
    forest_edges = link_counts.filter("node != root").select("node", "root")
    linked_nodes = materialize_sized(
        with_connected_component(
            materialize_sized(nodes_with_counts.filter("n_links > 0")),
            "node",
            forest_edges,
        )
    )

    components = linked_nodes.groupBy("component").agg(
        F.min("key").alias("first"), count("*").alias("size")
    )
    labelled_nodes = join_group_aggregates(
        linked_nodes,
        materialize_sized(components),
        ["component"],
        "size",
        spread_by=["node"],
    )
    digest_lookup = materialize_sized(
        labelled_nodes.select("digest", "copies", "n_links", "first")
    )

    sketch_keys = sketches.select("key", "digest")
    labelled_rows = join_group_aggregates(
        sketch_keys.dropna(subset="digest"),
        digest_lookup,
        ["digest"],
        "copies",
        "left",
        ["key"],
    )
    return labelled_rows.unionByName(
        sketch_keys.filter(isnull("digest")), allowMissingColumns=True
    ).select(
        "key",
        "digest",
        zeroifnull("n_links").alias("n_links"),
        coalesce("first", "key").alias("first"),
    )


def _count_clique_links(cliques: DataFrame) -> DataFrame:
    totals = cliques.groupBy("clique").agg(
        F.min("node").alias("root"), F.sum("copies").alias("rows")
    )
    members_with_totals = join_group_aggregates(
        cliques, materialize_sized(totals), ["clique"], "rows", spread_by=["node"]
    )
    return members_with_totals.select("node", "root", col("rows") - col("copies"))
