"""Group the misspellings in a vocabulary under much more frequent words at edit distance 1.

The vocabulary is split into sorted candidate lists that tasks scan independently (see `edit_scan`). If the edit between
two words falls in a character range (*zone*) of the shorter one, they are equal outside that zone. Each list therefore
holds words of two consecutive lengths that match outside a zone, and only the zone is compared. A word's initial zones
are its two halves. Oversized lists have their zone bisected again, so list size stays bounded however many words share
a prefix or suffix. Each pair is counted in exactly one list: the one whose zone contains the first differing position.
"""

import math
from collections.abc import Iterator
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    length,
    lit,
    lower,
    octet_length,
    overlay,
    regexp_extract_all,
    shiftright,
    stack,
    struct,
    substring,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from siteledger.functions import ColumnOrName
from siteledger.llm.batches import (
    BATCH_BYTES,
    limit_arrow_batches,
    run_offsets,
    sanitize_text,
)
from siteledger.llm.edit_scan import scan_sorted_lists
from siteledger.operators.columns import with_columns_no_pushdown
from siteledger.operators.skew import lookup_join
from siteledger.session import materialize_sized, get_shuffle_partitions

# Regex ranges of the code points allowed in a word.
LETTERS = r"A-Za-zÀ-ÿ"

# Lists above this size are split until the zone is a single letter, at which point the alphabet bounds their size.
LONGEST_LIST = 512

_WORD_COLUMNS = ("word", "n")
_ZONE_COLUMNS = ("length", "start", "width")
_NEIGHBOURS_SCHEMA = "word string, n_near long, best string, best_n long"


def explode_words(documents: DataFrame, min_length: int, *keep_cols: str) -> DataFrame:
    """Explode `text` into one row per `word`, retaining `keep_cols`.

    A word is a maximal run of at least `min_length` `LETTERS`, with A to Z lowercased. Null or empty texts produce no
    rows, and long texts are never truncated.
    """
    matches = regexp_extract_all(
        sanitize_text("text"), lit(f"[{LETTERS}]{{{min_length},}}"), 0
    )
    return documents.select(*keep_cols, explode(matches).alias("word")).withColumn(
        "word", _ascii_lower("word")
    )


def count_words(words: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """Return the row count `n` of each distinct `word` that meets `min_length` and `min_count`."""
    long_enough = with_columns_no_pushdown(words, {"word": col("word")}).filter(
        length("word") >= min_length
    )
    return (
        long_enough.groupBy("word")
        .agg(count("*").alias("n"))
        .filter(col("n") >= min_count)
    )


def group_spellings(vocabulary: DataFrame, min_ratio: int = 10) -> DataFrame:
    """Return `word`, `form`, `root`, `n`, `n_near` and `form_n` for a vocabulary with occurrence counts `n`.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point. A word's `form` is its
    most frequent neighbour, with ties broken by code-point order, provided it is at least `min_ratio` times as
    frequent; otherwise `form` and `form_n` are null. `root` is the last word in the chain of forms.

    Counts of duplicate words are summed. Rows with a null or empty word, or a null or non-positive count, are dropped.
    Other columns are ignored, and empty input produces empty output.
    """
    if min_ratio < 2:
        raise ValueError("A form must be at least twice as frequent as its variants.")
    valid = vocabulary.filter((col("word") != "") & (col("n") > 0))
    words = materialize_sized(
        valid.groupBy("word").agg(F.sum("n").cast("long").alias("n"))
    )
    min_length, max_ratio = words.agg(
        F.min(length("word")), F.max("n") / F.min("n")
    ).first()

    is_variant = col("best_n") >= min_ratio * col("n")
    forms = words.join(
        find_edit_neighbours(words, min_length or 1), "word", "left"
    ).select(
        *_WORD_COLUMNS,
        zeroifnull("n_near").alias("n_near"),
        when(is_variant, col("best")).alias("form"),
        when(is_variant, col("best_n")).alias("form_n"),
    )
    resolved = _with_roots(
        materialize_sized(forms),
        longest_chain=math.ceil(math.log(max_ratio or 1, min_ratio)),
    )
    return resolved.select("word", "form", "root", "n", "n_near", "form_n")


def find_edit_neighbours(words: DataFrame, min_length: int) -> DataFrame:
    """Return each `word` with its neighbour count `n_near`, most frequent neighbour `best` and its count `best_n`.

    `words` must be materialized. Words without neighbours are omitted.
    """
    limit_arrow_batches(words.sparkSession)
    entries = build_candidate_lists(words, min_length).repartition(
        get_shuffle_partitions(words), "list"
    )
    zone = substring("word", col("start") + 1, _effective_zone_width()).alias("zone")
    is_last = (col("start") + col("width") == col("length")).alias("is_last")
    ordered = entries.select(
        *_WORD_COLUMNS, "width", "list", zone, is_last
    ).sortWithinPartitions("width", "list", "zone")
    best = F.min(struct(-col("best_n"), "best", "best_n")).alias("first")
    totals = (
        ordered.mapInArrow(_scan, _NEIGHBOURS_SCHEMA)
        .groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), best)
    )
    return totals.select("word", "n_near", "first.best", "first.best_n")


def build_candidate_lists(words: DataFrame, min_length: int) -> DataFrame:
    """Return one row per word and `list`, with the list's shorter `length` and the zone's `start` and `width`."""
    by_length = words.withColumn(
        "length", explode(array(length("word") - 1, length("word")))
    )
    unsplit = by_length.filter(col("length") >= min_length).withColumns(
        {"start": lit(0), "width": col("length")}
    )
    entries = _bisect_zones(unsplit)
    bounded = entries.limit(0)
    while True:
        keyed = entries.withColumn("key", xxhash64("list"))
        list_sizes = keyed.filter("width > 1").groupBy("key").count()
        oversized = materialize_sized(
            list_sizes.filter(col("count") > LONGEST_LIST).select("key")
        )
        if oversized.isEmpty():
            return bounded.unionByName(entries)
        small, large = (
            lookup_join(keyed, oversized, ["key"], how).drop("key")
            for how in ("left_anti", "left_semi")
        )
        bounded = bounded.unionByName(small)
        entries = materialize_sized(_bisect_zones(large))


def _bisect_zones(entries: DataFrame) -> DataFrame:
    start, width = col("start"), col("width")
    half = shiftright(width, 1)
    halves = stack(lit(2), start, half, start + half, width - half).alias(
        "start", "width"
    )
    outside_zone = overlay("word", lit(""), start + 1, _effective_zone_width())
    bisected = entries.select(*_WORD_COLUMNS, "length", halves).filter(width > 0)
    return bisected.withColumn("list", concat_ws(" ", outside_zone, *_ZONE_COLUMNS))


def _effective_zone_width() -> Column:
    """Return the zone width for each word. The longer words of a list have one extra letter in the zone."""
    return col("width") + length("word") - col("length")


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_list(batches):
        for start, end in pairwise(run_offsets(batch["width"].to_numpy())):
            yield _compute_neighbours(batch[start:end])


def _rebatch_by_list(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batches of about `BATCH_BYTES`, aligned to list boundaries."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(part.nbytes for part in buffered) >= BATCH_BYTES:
            combined = pa.concat_batches(buffered)
            last_list_start = np.flatnonzero(_is_list_start(combined))[-1]
            buffered = [combined[last_list_start:]]
            yield combined[:last_list_start]
    if buffered:
        yield pa.concat_batches(buffered)


def _is_list_start(batch: pa.RecordBatch) -> np.ndarray:
    return np.append(
        True,
        pc.not_equal(batch["list"][1:], batch["list"][:-1]).to_numpy(
            zero_copy_only=False
        ),
    )


def _compute_neighbours(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Compute `_NEIGHBOURS_SCHEMA` rows for a batch of candidate lists with the same zone width."""
    left, right, prefix_lengths, _ = scan_sorted_lists(
        batch["zone"].to_pylist(), _is_list_start(batch)
    )
    width = batch["width"][0].as_py()
    zone_lengths = pc.utf8_length(batch["zone"]).to_numpy()
    # Pairs of longer words are counted in the lists of their own length, and insertions after a zone in the next zone.
    in_scope = np.minimum(zone_lengths[left], zone_lengths[right]) == width
    in_scope &= (prefix_lengths < width) | batch["is_last"].to_numpy(
        zero_copy_only=False
    )[left]
    src, dst = (
        np.concatenate([a[in_scope], b[in_scope]])
        for a, b in ((left, right), (right, left))
    )

    by_frequency = pc.sort_indices(
        batch, [("n", "descending"), ("word", "ascending")]
    ).to_numpy()
    best_rank = np.full(len(batch), len(batch))
    np.minimum.at(best_rank, src, np.argsort(by_frequency)[dst])
    matched, counts = np.unique(src, return_counts=True)
    best = batch.select(_WORD_COLUMNS).take(by_frequency[best_rank[matched]])
    return pa.record_batch(
        [batch["word"].take(matched), counts, *best.columns],
        ["word", "n_near", "best", "best_n"],
    )


def _with_roots(forms: DataFrame, longest_chain: int) -> DataFrame:
    """Add `root` by pointer jumping, doubling the hops covered in each iteration.

    Word counts increase along a chain, which bounds its length.
    """
    edges = forms.dropna(subset="form").select("word", col("form").alias("root"))
    for _ in range(max(longest_chain - 1, 0).bit_length()):
        next_hop = lookup_join(
            edges, edges.toDF("root", "further"), ["root"], spread_by=["word"]
        )
        edges = materialize_sized(
            next_hop.select("word", coalesce("further", "root").alias("root"))
        )
    return forms.join(edges, "word", "left").withColumn(
        "root", coalesce("root", "word")
    )


def _ascii_lower(word: ColumnOrName) -> Column:
    is_ascii = length(word) == octet_length(word)
    return when(is_ascii, lower(word)).otherwise(
        translate(word, ascii_uppercase, ascii_lowercase)
    )
