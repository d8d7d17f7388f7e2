"""Connected components by iterative graph contraction.

In each iteration, every task merges its edges into local components and labels each with its minimum node. A node
seen by several tasks then connects their components, and those edges form the next, smaller graph.
Edges are partitioned by one of their endpoints, chosen with a new seed each iteration, so a path of any length shrinks
by a constant factor per iteration (see Bögeholz, Brand and Todor, "In-database connected component analysis",
2020). High-degree nodes cause no skew: their edges can span any number of tasks, and each task emits the node once.
"""

from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, xxhash64

from siteledger.operators.skew import join_group_aggregates, lookup_join
from siteledger.session import materialize_sized

# Number of Arrow batches a task merges at a time, which bounds its memory usage.
BATCHES_PER_MERGE = 100


def with_connected_component(
    df: DataFrame, node_col: str, edges: DataFrame
) -> DataFrame:
    """Add `component`: the minimum node in the connected component of each row's `node_col`.

    `edges` has two columns of non-null nodes. An isolated node forms its own component.
    """
    parents = list(_contract_graph(edges.toDF("a", "b")))
    labels = parents.pop().toDF("_node", "_label")
    for level in reversed(parents):
        relabelled = lookup_join(
            level, labels.toDF("parent", "_label"), ["parent"], spread_by=["node"]
        )
        labels = materialize_sized(
            relabelled.select("node", coalesce("_label", "parent"))
        )
    labelled = lookup_join(df, labels.toDF(node_col, "_label"), [node_col])
    return labelled.select(*df.columns, coalesce("_label", node_col).alias("component"))


def _contract_graph(edges: DataFrame) -> Iterator[DataFrame]:
    """Yield each iteration's mapping from `node` to the `parent` that represents it in the next iteration."""
    for seed in count():
        partition_key = least(xxhash64(lit(seed), "a"), xxhash64(lit(seed), "b"))
        # With AQE, the hint splits partitions skewed by high-degree nodes and coalesces small ones.
        partitioned = (
            edges.withColumn("_owner", partition_key)
            .repartition("_owner")
            .hint("rebalance", "_owner")
        )
        # Sort so that the output is deterministic across task retries.
        ordered = (
            partitioned.sortWithinPartitions("_owner", "a", "b")
            .select("a", "b")
            .toDF("node", "root")
        )
        merged = materialize_sized(
            ordered.mapInArrow(_merge_local_components, ordered.schema)
        )
        parents = merged.groupBy("node").agg(
            F.min("root").alias("parent"), F.count("*").alias("seen")
        )
        parents = materialize_sized(parents)
        yield parents.drop("seen")
        shared_nodes = join_group_aggregates(
            merged, parents.filter("seen > 1"), ["node"], "seen"
        )
        edges = (
            shared_nodes.filter(col("root") != col("parent"))
            .select("root", "parent")
            .toDF("a", "b")
        )
        if edges.isEmpty():
            return


def _merge_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, BATCHES_PER_MERGE)):
        src, dst = pa.Table.from_batches(chunk).columns
        nodes = pa.chunked_array(src.chunks + dst.chunks).unique().sort()
        roots = find_component_roots(
            *(pc.index_in(endpoint, nodes).to_numpy() for endpoint in (src, dst)),
            len(nodes),
        )
        yield pa.record_batch([nodes, nodes.take(roots)], names=["node", "root"])


def find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the minimum connected node for nodes 0 to `num_nodes` - 1, given edges between `src` and `dst`."""
    roots = np.arange(num_nodes)
    while not np.array_equal(src_roots := roots[src], dst_roots := roots[dst]):
        np.minimum.at(
            roots, np.maximum(src_roots, dst_roots), np.minimum(src_roots, dst_roots)
        )
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
