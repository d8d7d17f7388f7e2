"""Hard negative mining for embedding models: find rows with a different label that score close to a positive.

Vectors are quantized so that scores are integers and reproducible across machines. Two exact searches then run over
the same `vector_blocks`: one finds each anchor's positives, and the other searches a score window below each positive.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    collect_list,
    floor,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    when,
)

from siteledger.llm.vector_blocks import write_blocks
from siteledger.session import materialize_sized

# If both squared norms are below this limit, so is the inner product, which then fits safely in 64 bits.
MAX_SCORE = 2**62


def quantize(vector: str, scale: int) -> Column:
    """Multiply each component by `scale` and floor it. Return null if the vector is non-finite or could overflow."""
    scaled = transform(vector, lambda component: component.cast("double") * scale)
    squared_norm = aggregate(
        scaled, lit(0.0), lambda acc, component: acc + component * component
    )
    return when(
        squared_norm < float(MAX_SCORE),
        transform(scaled, lambda component: floor(component)),
    )


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    num_positives: int = 5,
    num_negatives: int = 5,
    min_percent: int = 80,
    max_percent: int = 100,
    scale: int = 256,
) -> DataFrame:
    """Return (`anchor_id`, `positive_id`, `negative_id`) triplets with the negative's 1-based `rank` and both scores.

    A row's score is the inner product of its quantized `embedding` (see `quantize`) with the anchor's. Rows are ranked
    by descending score, with ties broken by ascending `vec_id`. An anchor's positives are the top rows with the same
    `label`. Each positive's negatives are the top rows with a different label that score between `min_percent` and
    `max_percent` of the positive's score, so a positive that scores below zero has no negatives.

    Rows are excluded if the id, label or vector is null, a component is null or non-finite, or their scores would
    overflow 64 bits. Only vectors of the same dimension are compared, and never rows with the same id. Duplicate rows
    count once per occurrence. Other columns are used only by `is_anchor`. Empty input produces empty output.
    """
    if (
        min(num_positives, num_negatives) < 1
        or not 0 <= min_percent <= max_percent < 200
    ):
        raise ValueError(
            "Ask for at least one row of each kind, within rising percentages below 200."
        )
    vector = quantize("embedding", scale).alias("vector")
    quantized_df = vectors.select(
        col("vec_id").cast("long"), "label", vector, is_anchor.alias("is_anchor")
    )
    corpus_df = materialize_sized(
        quantized_df.withColumn("row", monotonically_increasing_id())
    )
    corpus_df = corpus_df.dropna(subset=["vec_id", "label", "vector"])
    blocks = write_blocks(corpus_df)
    anchors_df = corpus_df.filter("is_anchor").withColumnRenamed("row", "anchor")

    full_range = array(_score_window(lit(1 - 2**63), lit(2**63 - 1)))
    positives_df = blocks.best_in_windows(
        anchors_df.withColumn("windows", full_range), num_positives, same_label=True
    )
    positives_df = positives_df.select("anchor", col("rank") - 1, "vec_id", "score")
    positives_df = materialize_sized(
        positives_df.toDF("anchor", "window", "positive_id", "positive_score")
    )

    one_percent = col("positive_score").cast("decimal(22, 2)") / 100
    negative_window = _score_window(
        ceil(one_percent * min_percent), floor(one_percent * max_percent)
    )
    windows = sort_array(
        collect_list(struct("window", negative_window.alias("scores")))
    )["scores"]
    queries_df = materialize_sized(
        anchors_df.join(
            positives_df.groupBy("anchor").agg(windows.alias("windows")), "anchor"
        )
    )
    negatives_df = blocks.best_in_windows(queries_df, num_negatives, same_label=False)
    negatives_df = negatives_df.withColumnsRenamed(
        {"vec_id": "negative_id", "score": "negative_score"}
    )
    pairs_df = positives_df.join(
        anchors_df.select("anchor", col("vec_id").alias("anchor_id")), "anchor"
    )
    triplets_df = pairs_df.join(negatives_df, ["anchor", "window"])
    return triplets_df.select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )


def _score_window(low: Column, high: Column) -> Column:
    return struct(low.cast("long").alias("low"), high.cast("long").alias("high"))
