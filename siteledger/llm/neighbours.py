"""Pair each document with the next one to compare fingerprint similarity for unrelated and edited texts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lag,
    length,
    lit,
    sha2,
    shiftright,
    struct,
    when,
    xxhash64,
)

from siteledger.llm.batches import sanitize_text
from siteledger.llm.fingerprints import fingerprint, fingerprint_similarity
from siteledger.llm.ranges import (
    constant_array,
    range_bounds,
    range_index,
    count_equal_bounds,
)
from siteledger.session import get_shuffle_partitions


def with_next_document(documents: DataFrame) -> DataFrame:
    """Return `doc_id`, `text` and `fingerprint`, plus the text and fingerprint of the `next` row by descending id.

    The last row wraps around to the first, so a single row is paired with itself. Null ids sort last, and ties are
    broken by a hash of the text, independent of input order. Duplicate rows are preserved. Null text is treated as
    empty, and text is never truncated. Other columns are ignored. Empty input produces empty output.

    Texts are shuffled once: each id range is sorted by one task, and its boundary rows are copied to the next range.
    """
    sort_key = coalesce(col("doc_id").cast("long"), lit(-(2**63)))
    text_hash = xxhash64("text")
    df = documents.select(
        "doc_id", sanitize_text("text").alias("text"), sort_key.alias("place")
    )
    bounds = range_bounds(df, "place", get_shuffle_partitions(df))
    range_id = range_index("place", bounds)
    if len(set(bounds)) < len(bounds):
        # Distribute a skewed id that spans several ranges across them in hash order.
        hash_fraction = (shiftright(text_hash, 32) + 2**31) / 2**32
        range_id += floor(hash_fraction * count_equal_bounds("place", bounds)).cast(
            "int"
        )
    df = df.withColumn("range", range_id)

    max_keys = dict(df.groupBy("range").agg(F.max("place")).collect())
    range_ids = range(len(bounds) + 1)
    nonempty_ranges = sorted(max_keys)
    next_ranges = dict(zip(nonempty_ranges, nonempty_ranges[1:] + nonempty_ranges[:1]))
    max_key, next_range = (
        constant_array([lookup.get(i, 0) for i in range_ids], "long")[col("range")]
        for lookup in (max_keys, next_ranges)
    )
    replicated_df = (
        df.withColumn("fingerprint", fingerprint("text"))
        .withColumn(
            "is_own",
            explode(
                when(col("place") == max_key, lit([True, False])).otherwise(lit([True]))
            ),
        )
        .withColumn(
            "range", when(col("is_own"), col("range")).otherwise(next_range.cast("int"))
        )
    )
    range_window = Window.partitionBy("range").orderBy("is_own", "place", text_hash)
    paired_df = replicated_df.repartitionById(len(range_ids), "range")
    paired_df = paired_df.withColumn(
        "next", lag(struct("text", "fingerprint")).over(range_window)
    )
    return paired_df.filter("is_own").select("doc_id", "text", "fingerprint", "next")


def compare_fingerprints(paired_df: DataFrame) -> DataFrame:
    """Compare each fingerprint with those of the row's `edited` text and `next` document (see `with_next_document`)."""
    return paired_df.withColumn("edited_fingerprint", fingerprint("edited")).select(
        "doc_id",
        length("text").cast("long").alias("n_chars"),
        sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        fingerprint_similarity("fingerprint", "edited_fingerprint").alias(
            "near_edited"
        ),
        fingerprint_similarity("fingerprint", "next.fingerprint").alias("near_next"),
    )
