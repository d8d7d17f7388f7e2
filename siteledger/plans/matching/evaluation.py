"""Evaluate the coverage and accuracy of address matching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    try_divide,
    when,
)

from siteledger.functions.addresses import standardize_address
from siteledger.functions.geo import WORLD, distance_m
from siteledger.functions.numbers import percentage
from siteledger.functions.text import tokens
from siteledger.operators.similarity import scored_text, with_similarity
from siteledger.operators.skew import lookup_join, repartition_small_input
from siteledger.plans.geocoding.gazetteer import load_geocoded
from siteledger.plans.matching.cascade import match_addresses, match_cascade
from siteledger.session import materialize, materialize_sized
from siteledger.sources.outputs import SECTOR_COLUMN
from siteledger.sources.tables import read_table, read_table_at, table_path

SAME_BUILDING_METRES = 25
SAME_AREA_METRES = 250

# A token is frequent if it occurs in at least this percentage of a sector's rows.
MIN_TOKEN_FREQUENCY_PERCENT = 1


def read_address_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Read and repartition address pairs, which are small on disk but expensive to score."""
    return repartition_small_input(
        read_table_at(spark, path, "address_pairs"), "pair_id", bytes_per_core=2**16
    )


def score_address_pairs(pairs: DataFrame) -> DataFrame:
    """Add the similarity `score` that matching would assign to the raw strings `address_a` and `address_b`."""
    standardized = pairs.withColumns(
        {f"standard_{side}": standardize_address(f"address_{side}") for side in "ab"}
    )
    scored = with_similarity(
        standardized, scored_text("standard_a"), scored_text("standard_b")
    )
    return scored.select(*pairs.columns, "score")


def compute_precision_recall_curve(scored: DataFrame) -> DataFrame:
    """Compute precision and recall at each threshold from 0 to 100 for pairs with a `score` and `same_place` label."""
    histogram = scored.groupBy("score").agg(
        count_if("same_place"), count_if(~col("same_place"))
    )
    # Ensure one row per threshold even when the input is empty.
    zero_row = scored.sparkSession.sql("SELECT 0, 0L, 0L")
    is_match = col("score") >= col("threshold")
    tp, fp, fn = map(col, ("true_matches", "false_matches", "missed_matches"))
    return (
        histogram.union(zero_row)
        .toDF("score", "same", "different")
        .withColumn("threshold", explode(sequence(lit(0), lit(100))))
        .groupBy("threshold")
        .agg(
            F.sum(when(is_match, col("same")).otherwise(0)).alias("true_matches"),
            F.sum(when(is_match, col("different")).otherwise(0)).alias("false_matches"),
            F.sum(when(~is_match, col("same")).otherwise(0)).alias("missed_matches"),
        )
        .withColumns(
            {
                "match_precision": try_divide(tp, tp + fp),
                "match_recall": try_divide(tp, tp + fn),
            }
        )
    )


def evaluate_match_accuracy(matched: DataFrame, geocoded: DataFrame) -> DataFrame:
    """Count matched locations by distance from their official coordinates, per sector and match type."""
    official_columns = ("official_latitude", "official_longitude")
    joined = matched.join(
        geocoded.select("source_row", "latitude", "longitude").toDF(
            "source_row", *official_columns
        ),
        "source_row",
    )
    error = col("error_m")
    return (
        joined.filter(WORLD.contains() & WORLD.contains(*official_columns))
        .withColumn("error_m", distance_m(*official_columns, "latitude", "longitude"))
        .groupBy(
            SECTOR_COLUMN,
            "match_method",
            "match_score",
            (col("tied_candidates") > 1).alias("was_tied"),
        )
        .agg(
            count("*").alias("compared"),
            count_if(error <= SAME_BUILDING_METRES).alias(
                f"within_{SAME_BUILDING_METRES}m"
            ),
            count_if(error <= SAME_AREA_METRES).alias(f"within_{SAME_AREA_METRES}m"),
            count_if(error > SAME_AREA_METRES).alias(f"beyond_{SAME_AREA_METRES}m"),
        )
    )


def find_frequent_tokens(
    geocodes: DataFrame, min_percent: float = MIN_TOKEN_FREQUENCY_PERCENT
) -> DataFrame:
    """Find tokens that occur in at least `min_percent` percent of a sector's rows. The counts are exact."""
    token = explode(array_distinct(tokens(standardize_address("full_address")))).alias(
        "token"
    )
    counts = (
        geocodes.select("sector", token)
        .groupBy("sector", "token")
        .agg(count("*").alias("token_rows"))
    )
    totals = materialize_sized(
        geocodes.groupBy("sector").agg(count("*").alias("sector_rows"))
    )
    frequencies = lookup_join(counts, totals, ["sector"], "inner", spread_by=["token"])
    return frequencies.filter(
        col("token_rows") * 100 >= col("sector_rows") * min_percent
    )


def address_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the similarity score of each address pair, from 0 to 100."""
    pairs = read_address_pairs(spark, table_path(data_dir, "address_pairs"))
    return score_address_pairs(pairs).select("pair_id", "score")


def match_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of the similarity score on labelled pairs, to evaluate the match threshold."""
    labelled = read_address_pairs(spark, table_path(data_dir, "address_pairs")).dropna(
        subset=["same_place"]
    )
    return compute_precision_recall_curve(score_address_pairs(labelled))


def match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report match counts and coordinate coverage per sector. A failed geocode matches but has no coordinates."""
    method = col("match_method")
    return (
        match_cascade(spark, data_dir)
        .groupBy(SECTOR_COLUMN)
        .agg(
            count("*").alias("locations"),
            count_if(method == "exact").alias("exact_matches"),
            count_if(method == "fuzzy").alias("fuzzy_matches"),
            count("latitude").alias("with_latitude"),
            percentage(count("latitude"), count("*")).alias("coverage_pct"),
        )
    )


def match_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the accuracy of matched coordinates against the official address points."""
    required_columns = [
        "source_row",
        SECTOR_COLUMN,
        "full_address",
        "postcode_cleaned",
        "latitude",
        "longitude",
    ]
    geocoded = materialize(
        load_geocoded(spark, data_dir)
        .filter(WORLD.contains())
        .select(*required_columns)
    )
    return evaluate_match_accuracy(
        match_addresses(geocoded, read_table(spark, data_dir, "stored_geocodes")),
        geocoded,
    )


def frequent_address_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find address tokens too common to indicate a match, although sharing one is enough to pass the threshold."""
    return find_frequent_tokens(read_table(spark, data_dir, "stored_geocodes"))
