"""Best-fit bin packing of pieces into fixed-capacity sequences, in bulk-synchronous rounds.

Each round range-sorts the pending pieces together with the gaps (the free space in open sequences) by descending size.
In that order, a piece's best fit is the nearest preceding gap that is still free. Pieces competing for the same gap
are assigned to it, and to the next larger gaps, by rank. This is bracket matching, with gaps as opening brackets and
pieces as closing brackets, and it needs no sequential pass: a prefix sum gives each row its depth, and a piece takes
the preceding gap at the same depth. Gaps then shrink by the space used, and unmatched pieces go to the next round.

New sequences are opened only when a lower bound shows that the pending pieces require them. The number of rounds,
about ten, depends on the capacity and very little on the number of pieces. Only counts are collected to the driver.
"""

import math
from functools import reduce
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    desc,
    explode,
    floor,
    isnotnull,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from siteledger.llm.batches import lengths_to_offsets
from siteledger.llm.ranges import constant_array, range_index
from siteledger.llm.tokens import token_pieces
from siteledger.session import materialize_sized, get_shuffle_partitions

# Early rounds open sequences only for long pieces, leaving the short pieces to fill the remaining gaps.
CONSERVATIVE_ROUNDS = 2

RANGES_PER_TASK = 8

# The packing state has one row per pending piece, per gap and per piece placed in the previous round.
_PIECE, _PLACED, _GAP = -1, 0, 1


def pack_documents(
    documents: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize `text`, split only documents that exceed `capacity`, and pack them. See `token_pieces` and `pack`."""
    return pack(token_pieces(documents, tokenizer_path, capacity, end_id), capacity)


def pack(
    pieces: DataFrame, capacity: int, key_columns: tuple[str, ...] = ("doc_id", "piece")
) -> DataFrame:
    """Pack pieces by `length`, adding `sequence_id` and `offset`. Both are zero-based and leave no gaps.

    Ties in length are broken by a hash of `key_columns`, so the result is independent of partitioning. Duplicate rows
    are packed individually. A null or non-positive length gets a null placement, and a length above `capacity` raises
    `ValueError`. Existing `sequence_id` and `offset` columns are replaced, and all others are preserved. Empty input
    produces empty output.
    """
    indexed_df = materialize_sized(
        pieces.select(
            monotonically_increasing_id().alias("id"),
            _tiebreak_rank(*key_columns).alias("rank"),
            col("length").cast("long").alias("size"),
            struct("*").alias("row"),
        )
    )
    state_df = indexed_df.filter(col("size") > 0).select(
        lit(_PIECE).alias("kind"), "id", "rank", "size"
    )
    null_placement = lit(None).cast("struct<sequence_id: long, offset: long>")
    placement_dfs = [indexed_df.select("id", null_placement.alias("place")).limit(0)]
    num_sequences = 0
    for round_number in count():
        piece_counts, gap_counts = _counts_by_size(state_df, capacity)
        if not piece_counts.any():
            break
        num_new_sequences = _min_new_sequences(
            piece_counts, gap_counts, by_volume=round_number >= CONSERVATIVE_ROUNDS
        )
        state_df = state_df.unionByName(
            _create_empty_sequences(
                state_df, num_sequences, num_new_sequences, capacity
            )
        )
        num_sequences += num_new_sequences
        gap_counts[capacity] += num_new_sequences

        updated_df = materialize_sized(
            _apply_placements(
                _match_pieces_to_gaps(state_df, piece_counts, gap_counts), capacity
            )
        )
        placement_dfs.append(
            updated_df.filter(col("kind") == _PLACED).select("id", "place")
        )
        state_df = updated_df.filter(col("kind") != _PLACED).drop("place")

    joined_df = indexed_df.join(
        reduce(DataFrame.unionByName, placement_dfs), "id", "left"
    )
    passthrough_columns = (
        col("row")[name].alias(name)
        for name in pieces.drop("sequence_id", "offset").columns
    )
    return joined_df.select(*passthrough_columns, "place.*")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate `pack_documents` output into one row per sequence: `sequence_id`, `ids`, `doc_ids` and `offsets`."""
    pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select("sequence_id", token_ids, "pieces.doc_id", "pieces.offset")
        .toDF("sequence_id", "ids", "doc_ids", "offsets")
    )


def _counts_by_size(
    state_df: DataFrame, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count the pending pieces and open gaps of each size up to `capacity`."""
    counts = {kind: np.zeros(capacity + 1, np.int64) for kind in (_PIECE, _GAP)}
    for kind, size, num_rows in (
        state_df.groupBy("kind", least("size", lit(capacity + 1))).count().collect()
    ):
        if size > capacity:
            raise ValueError(
                f"{num_rows} pieces are longer than the capacity of {capacity}."
            )
        counts[kind][size] = num_rows
    return counts[_PIECE], counts[_GAP]


def _min_new_sequences(
    piece_counts: np.ndarray, gap_counts: np.ndarray, by_volume: bool
) -> int:
    """Return a lower bound on new sequences: pieces at or above each size must fit by count and, optionally, volume."""
    capacity = len(piece_counts) - 1
    sizes = np.arange(len(piece_counts))

    def suffix_sum(values: np.ndarray) -> np.ndarray:
        return np.cumsum(values[::-1])[::-1]

    cumulative_pieces = suffix_sum(piece_counts)
    cumulative_gaps = suffix_sum(gap_counts)
    bounds = [
        (cumulative_pieces[size] - cumulative_gaps[size::size].sum())
        / (capacity // size)
        for size in np.flatnonzero(piece_counts)
    ]
    if by_volume:
        bounds.append(suffix_sum((piece_counts - gap_counts) * sizes).max() / capacity)
    return max(0, math.ceil(max(bounds)))


def _tiebreak_rank(*key_columns: str) -> Column:
    """Hash `key_columns` to a value from 0 to 1 that breaks ties between pieces, or gaps, of equal size."""
    return xxhash64(*key_columns) / 2.0**64 + 0.5


def _size_descending_order() -> list[Column | str]:
    return [desc("size"), desc("kind"), "rank", "id"]


def _create_empty_sequences(
    state_df: DataFrame, start_id: int, num_sequences: int, capacity: int
) -> DataFrame:
    columns = {"kind": lit(_GAP), "rank": _tiebreak_rank("id"), "size": lit(capacity)}
    return state_df.sparkSession.range(start_id, start_id + num_sequences).withColumns(
        columns
    )


def _match_pieces_to_gaps(
    state_df: DataFrame, piece_counts: np.ndarray, gap_counts: np.ndarray
) -> DataFrame:
    """Drop gaps too small for any piece and add `host`: a piece's assigned sequence id, or a gap's own id.

    A gap that fits several of the longest pieces gets that many slots (`seats`), so short pieces can share a round.
    """
    sizes, (min_size, max_size) = (
        np.arange(len(gap_counts)),
        np.flatnonzero(piece_counts)[[0, -1]].tolist(),
    )
    slots_by_size = np.clip(
        sizes // max_size,
        1,
        math.ceil(piece_counts.sum() / gap_counts[max_size:].sum()),
    )
    gap_counts = np.where(sizes >= min_size, gap_counts, 0)
    ranged_df = state_df.filter(col("size") >= min_size).withColumns(
        {
            "seats": constant_array(slots_by_size, "int")[col("size").cast("int")],
            "range": _range_partition_id(
                piece_counts,
                gap_counts,
                RANGES_PER_TASK * get_shuffle_partitions(state_df),
            ),
        }
    )
    return _assign_pieces_to_slots(
        _with_depth(ranged_df).withColumn(
            "band", _depth_band_key(gap_counts, slots_by_size)
        )
    )


def _range_partition_id(
    piece_counts: np.ndarray, gap_counts: np.ndarray, num_ranges: int
) -> Column:
    """Return each row's range partition id, using counts and ranks to balance the ranges without sampling."""
    offsets = lengths_to_offsets(
        np.column_stack([gap_counts, piece_counts])[::-1].ravel()
    )
    run_index = 2 * (len(gap_counts) - 1 - col("size").cast("int")) + (
        col("kind") == _PIECE
    ).cast("int")
    run_start, run_length = (
        constant_array(values, "long")[run_index]
        for values in (offsets, np.diff(offsets))
    )
    return floor(
        (run_start + run_length * col("rank")) / math.ceil(offsets[-1] / num_ranges)
    ).cast("int")


def _with_depth(ranged_df: DataFrame) -> DataFrame:
    """Add `depth`: the cumulative slot count through the current row, minus the number of preceding pieces."""
    delta = col("kind") * col("seats")
    totals = dict(ranged_df.groupBy("range").agg(F.sum(delta)).collect())
    offsets = constant_array(
        lengths_to_offsets(
            [totals.get(range_id, 0) for range_id in range(max(totals))]
        ),
        "long",
    )
    window = (
        Window.partitionBy("range")
        .orderBy(*_size_descending_order())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return ranged_df.withColumn(
        "depth",
        offsets[col("range")] + F.sum(delta).over(window) - least(delta, lit(0)),
    )


def _depth_band_key(gap_counts: np.ndarray, slots_by_size: np.ndarray) -> Column:
    """Return a partition key that co-locates rows at the same depth, or at depths spanned by the same gap's slots.

    Multi-slot gaps sort before all pieces, so their counts determine which depths each one spans.
    """
    widths = np.unique(slots_by_size)[::-1]
    ends = np.cumsum(
        [width * gap_counts[slots_by_size == width].sum() for width in widths]
    )
    depth = col("depth")
    segment = range_index("depth", ends[:-1].tolist())
    return depth + pmod(
        constant_array(ends, "long")[segment] - depth,
        constant_array(widths, "long")[segment],
    )


def _assign_pieces_to_slots(banded_df: DataFrame) -> DataFrame:
    """Assign each piece to the immediately preceding slot at the same depth.

    Rows of a given size and kind reach each depth at most once, so a window partition has at most two rows per size.
    """
    previous_slot = lag("id").over(
        Window.partitionBy("band", "level").orderBy(*_size_descending_order())
    )
    return (
        banded_df.repartition("band")
        .withColumn(
            "level", explode(sequence(col("depth") - col("seats") + 1, "depth"))
        )
        .withColumn(
            "host", when(col("kind") == _GAP, col("id")).otherwise(previous_slot)
        )
        .filter(col("level") == col("depth"))
    )


def _apply_placements(matched_df: DataFrame, capacity: int) -> DataFrame:
    """Return the state after a round, with `place` set for matched pieces and gaps reduced by the space used."""
    is_gap = col("kind") == _GAP
    size = col("size")
    window = Window.partitionBy("band", "host").orderBy(desc("kind"), "rank", "id")
    free_space = F.sum(col("kind") * size)
    free_after_piece = free_space.over(window.rowsBetween(Window.unboundedPreceding, 0))
    free_after_round = free_space.over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    is_placed = ~is_gap & isnotnull("host")
    placement = struct(
        col("host").alias("sequence_id"),
        (capacity - free_after_piece - size).alias("offset"),
    )
    return matched_df.select(
        when(is_placed, _PLACED).otherwise(col("kind")).alias("kind"),
        "id",
        "rank",
        when(is_gap, free_after_round).otherwise(size).alias("size"),
        when(is_placed, placement).alias("place"),
    )
