"""Store integer vectors as Hilbert-ordered Parquet blocks and run exact top-k searches within score windows.

Spark range-partitions and sorts the rows along the curve. Each partition becomes a shard (column `shelf`): a Parquet
file with one row group per block. A block's *zone map* holds the minimum and maximum of each dimension. Interval
arithmetic turns that bounding box into bounds on an anchor's inner product with any row of the block, and a task reads
only the row groups whose bounds overlap one of its windows. A window's score threshold rises as its top-k fills, so the
most promising blocks are read first.

The blocks are never shuffled: anchors are sent to each shard in bounded batches instead. Every task attempt writes a
uniquely named file, and only files listed in the committed zone maps are read. The files are stored in the shared
folder, which PyArrow must be able to open.
"""

import math
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    desc,
    explode,
    greatest,
    lit,
    percentile_approx,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from siteledger.llm.batches import make_batch_udf, run_offsets
from siteledger.llm.hilbert import hilbert_keys
from siteledger.operators.picks import top_n_per_key
from siteledger.session import (
    materialize_sized,
    new_scratch_folder,
    get_shuffle_partitions,
)
from siteledger.sources import files

BLOCK_ROWS = 512

# Approximate maximum number of vector components per shard and per batch of anchors.
VALUES_PER_SHARD = 2**26
BATCH_VALUES = 2**20
_MAX_TASKS_PER_SHARD = 64

# Number of leading dimensions and bits per dimension for the Hilbert curve. These affect only the sort order.
CURVE_DIMENSIONS = 64
CURVE_BITS = 5

_BOUNDS_TYPE = pa.list_(pa.int64())
_ZONE_MAP_SCHEMA = pa.schema(
    {
        "shelf": pa.int32(),
        "file": pa.string(),
        "block": pa.int32(),
        "first_id": pa.int64(),
    }
    | {"lows": _BOUNDS_TYPE, "highs": _BOUNDS_TYPE}
)
_NO_SCORE = np.iinfo(np.int64).min


@dataclass(frozen=True)
class VectorBlocks:
    """Vector blocks stored under `uri`, with their shard count (`shelves`) and `zone_maps`."""

    uri: str
    shelves: int
    zone_maps: DataFrame

    def best_in_windows(
        self, anchors: DataFrame, count: int, same_label: bool
    ) -> DataFrame:
        """Return the `vec_id`, `score` and `rank` of the top `count` rows for each `anchor` and score `window`.

        `anchors` must be materialized, with a unique `anchor` number, `vec_id`, `label`, `vector` and `windows`, a
        zero-indexed array of `low` and `high` score bounds. A row is eligible if it has a different id, a vector of
        the same length, and the same or a different label, according to `same_label`. Rows are ranked by descending
        score, then ascending id.
        """
        num_values = anchors.agg(zeroifnull(F.sum(F.size("vector")))).first()[0]
        num_batches = num_values // BATCH_VALUES + 1
        num_tasks = self.shelves * min(num_batches, _MAX_TASKS_PER_SHARD)
        # The anchors are small until replicated to every shard, so repartition first to spread that work over tasks.
        queries = anchors.select(
            "anchor", "vec_id", "label", "vector", "windows"
        ).repartition(self.shelves, "anchor")
        queries = queries.withColumns(
            {"batch": pmod(xxhash64("anchor"), num_batches), "length": F.size("vector")}
        )
        queries = queries.withColumn(
            "shelf", explode(sequence(lit(0), lit(self.shelves - 1)))
        )
        zones = self.zone_maps.withColumn(
            "batch", explode(sequence(lit(0).cast("long"), lit(num_batches - 1)))
        )
        zones = zones.withColumn("length", F.size("lows"))

        group_keys = ["shelf", "batch", "length"]
        uri = self.uri
        queries, zones = (
            df.repartition(num_tasks, *group_keys).groupBy(*group_keys)
            for df in (queries, zones)
        )
        candidates = queries.cogroup(zones).applyInArrow(
            lambda anchor_batch, zone_maps: _search_shard(
                anchor_batch, zone_maps, uri, count, same_label
            ),
            "anchor long, window long, vec_id long, score long",
        )
        return top_n_per_key(
            candidates, ["anchor", "window"], [desc("score"), "vec_id"], count, "rank"
        )


def write_blocks(df: DataFrame) -> VectorBlocks:
    """Write vectors as Parquet blocks in Hilbert order.

    `df` must be materialized, with a unique `row` number, `vec_id`, `label` and an integer `vector`, all non-null.
    """
    spark = df.sparkSession
    max_abs = greatest(array_max("vector"), -array_min("vector"))
    # Size the grid by a percentile so outliers are clipped to its edge rather than squeezing other rows into the middle.
    num_values, extent = df.agg(
        zeroifnull(F.sum(F.size("vector"))), percentile_approx(max_abs, 0.99, 100)
    ).first()
    num_shards = max(
        get_shuffle_partitions(df), math.ceil(num_values / VALUES_PER_SHARD)
    )
    curve_key = make_batch_udf(
        partial(_space_filling_curve_keys, extent=extent or 1), "binary"
    )("vector")
    order = [F.size("vector"), "place", "vec_id", "row"]
    ordered = (
        df.withColumn("place", curve_key)
        .repartitionByRange(num_shards, *order)
        .sortWithinPartitions(*order)
    )
    sharded = ordered.select(
        spark_partition_id().alias("shelf"), "vec_id", "label", "vector"
    )

    uri = files.get_qualified_uri(spark, new_scratch_folder(spark, "vector-blocks"))
    zone_maps = sharded.mapInArrow(
        partial(_write_block_file, uri=uri, size=BLOCK_ROWS),
        from_arrow_schema(_ZONE_MAP_SCHEMA),
    )
    return VectorBlocks(uri, num_shards, materialize_sized(zone_maps))


def search_blocks(
    anchors: pa.Table,
    zone_maps: pa.Table,
    read_block: Callable[[int], pa.Table],
    count: int,
    same_label: bool,
) -> pa.Table:
    """Return one shard's top rows for each window, calling `read_block` only for blocks that cannot be pruned."""
    top_k = _TopKWindows(anchors, count, same_label)
    lows, highs = (_to_matrix(zone_maps[bound]) for bound in ("lows", "highs"))
    centres = (highs + lows) / 2
    radii = (highs - lows) / 2
    vectors = top_k.vectors.astype(np.float64)
    magnitudes = np.abs(vectors)
    priority = centres @ vectors.sum(axis=0) + radii @ magnitudes.sum(axis=0)
    first_ids = zone_maps["first_id"].to_numpy()
    for zone in np.lexsort((first_ids, -priority)):
        # The rounding tolerance is below one unless the scores are too large for doubles to represent exactly.
        radius = radii[zone] + 1e-12 * (radii[zone] + np.abs(centres[zone]))
        midpoint = vectors @ centres[zone]
        half_width = magnitudes @ radius
        windows = top_k.open_to(
            np.ceil(midpoint - half_width),
            np.floor(midpoint + half_width),
            first_ids[zone],
        )
        if len(windows):
            top_k.offer(read_block(zone_maps["block"][zone].as_py()), windows)
    return top_k.found()


class _TopKWindows:
    """Tracks the running top-k rows for each score window of a batch of anchors."""

    _AT_A_TIME = 2048

    def __init__(self, anchors: pa.Table, count: int, same_label: bool) -> None:
        window_lists = anchors["windows"].combine_chunks()
        self.vectors = _to_matrix(anchors["vector"])
        self._owner = window_lists.value_parent_indices().to_numpy()
        self._low, self._high = (
            window_lists.flatten().field(bound).to_numpy() for bound in ("low", "high")
        )
        self._anchor, self._own_id = (
            anchors[name].to_numpy()[self._owner] for name in ("anchor", "vec_id")
        )
        self._labels = anchors["label"].unique()
        self._same_label = same_label
        self._own_label = self._label_codes(anchors)[self._owner]
        self._scores = np.full((len(self._owner), count), _NO_SCORE)
        self._ids = np.zeros_like(self._scores)

    def open_to(
        self, lower: np.ndarray, upper: np.ndarray, first_id: int
    ) -> np.ndarray:
        """Return the windows that a block could improve, given its per-anchor score bounds and its minimum id."""
        lower = lower[self._owner]
        upper = upper[self._owner]
        kth_score = self._scores[:, -1]
        can_improve = (upper > kth_score) | (
            (upper == kth_score) & (first_id < self._ids[:, -1])
        )
        return np.flatnonzero(
            (np.maximum(lower, self._low) <= np.minimum(upper, self._high))
            & can_improve
        )

    def offer(self, block: pa.Table, windows: np.ndarray) -> None:
        """Update the top-k of the given windows from a block, which must be sorted by id."""
        ids = block["vec_id"].to_numpy()
        labels = self._label_codes(block)
        block_vectors = _to_matrix(block["vector"])
        for chunk in np.array_split(windows, len(windows) // self._AT_A_TIME + 1):
            anchor_indices, inverse = np.unique(self._owner[chunk], return_inverse=True)
            scores = _inner_products(self.vectors[anchor_indices], block_vectors)[
                inverse
            ]
            lower = np.maximum(self._low[chunk], self._scores[chunk, -1])
            valid = (
                (scores >= lower[:, None])
                & (scores <= self._high[chunk, None])
                & (ids != self._own_id[chunk, None])
            )
            valid &= (labels == self._own_label[chunk, None]) == self._same_label
            has_match = valid.any(axis=1)
            self._merge(
                chunk[has_match],
                np.where(valid[has_match], scores[has_match], _NO_SCORE),
                ids,
            )

    def found(self) -> pa.Table:
        """Return one row per filled top-k slot of each window."""
        windows, slots = np.nonzero(self._scores != _NO_SCORE)
        window_numbers = windows - np.searchsorted(self._owner, self._owner[windows])
        best = {
            "vec_id": self._ids[windows, slots],
            "score": self._scores[windows, slots],
        }
        return pa.table(
            {"anchor": self._anchor[windows], "window": window_numbers, **best}
        )

    def _merge(self, windows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        best_scores = [self._scores[windows]]
        best_ids = [self._ids[windows]]
        rows = np.arange(len(windows))
        count = self._scores.shape[1]
        for _ in range(count):
            best_cols = scores.argmax(axis=1)
            best_scores.append(scores[rows, best_cols, None])
            best_ids.append(ids[best_cols, None])
            scores[rows, best_cols] = _NO_SCORE
        best_scores = np.hstack(best_scores)
        best_ids = np.hstack(best_ids)
        top_k = np.lexsort((best_ids, ~best_scores))[:, :count]
        self._scores[windows], self._ids[windows] = (
            best_scores[rows[:, None], top_k],
            best_ids[rows[:, None], top_k],
        )

    def _label_codes(self, table: pa.Table) -> np.ndarray:
        return pc.index_in(table["label"], self._labels).fill_null(-1).to_numpy()


def _search_shard(
    anchors: pa.Table, zone_maps: pa.Table, uri: str, count: int, same_label: bool
) -> pa.Table:
    if not (len(anchors) and len(zone_maps)):
        return pa.table(
            dict.fromkeys(
                ["anchor", "window", "vec_id", "score"], pa.array([], pa.int64())
            )
        )
    fs, folder = files.resolve_worker_filesystem(uri)
    with fs.open_input_file(f"{folder}/{zone_maps['file'][0]}") as file:
        read_block = partial(pq.ParquetFile(file).read_row_group, use_threads=False)
        return search_blocks(anchors, zone_maps, read_block, count, same_label)


def _write_block_file(
    batches: Iterator[pa.RecordBatch], uri: str, size: int
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    (fs, folder), name = (
        files.resolve_worker_filesystem(uri),
        f"{first_batch['shelf'][0]}-{uuid.uuid4().hex}.parquet",
    )
    fs.create_dir(folder)
    zone_maps = []
    schema = first_batch.drop_columns("shelf").schema
    with pq.ParquetWriter(f"{folder}/{name}", schema, fs) as writer:
        for block_index, block in enumerate(
            _split_into_blocks(chain([first_batch], batches), size)
        ):
            block, vectors = block.sort_by("vec_id"), _to_matrix(block["vector"])
            writer.write_batch(block.drop_columns("shelf"))
            metadata = (
                block["shelf"][0].as_py(),
                name,
                block_index,
                block["vec_id"][0].as_py(),
            )
            zone_maps.append(
                dict(
                    zip(
                        _ZONE_MAP_SCHEMA.names,
                        (*metadata, vectors.min(axis=0), vectors.max(axis=0)),
                    )
                )
            )
    yield pa.RecordBatch.from_pylist(zone_maps, _ZONE_MAP_SCHEMA)


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in pairwise(
            run_offsets(batch["vector"].value_lengths().to_numpy())
        ):
            yield from (
                batch[offset : min(offset + size, end)]
                for offset in range(start, end, size)
            )


def _space_filling_curve_keys(vectors: pa.Array, extent: int) -> pa.Array:
    keys = [b""] * len(vectors)
    lengths = vectors.value_lengths().to_numpy()
    for length in set(lengths.tolist()) - {0}:
        rows = np.flatnonzero(lengths == length)
        scaled = (_to_matrix(vectors.take(rows))[:, :CURVE_DIMENSIONS] + extent) / (
            2 * extent
        )
        cells = np.clip(scaled * 2**CURVE_BITS, 0, 2**CURVE_BITS - 1)
        for row, key in zip(rows, hilbert_keys(cells, CURVE_BITS)):
            keys[row] = key.tobytes()
    return pa.array(keys, pa.binary())


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = pc.list_flatten(vectors).to_numpy()
    return values.reshape(len(vectors), len(values) // len(vectors))


def _inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using much faster float64 arithmetic when every sum fits in 53 bits."""
    if (
        int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * a.shape[1]
        < 2**53
    ):
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T
