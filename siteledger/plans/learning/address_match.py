"""Train a classifier on labelled pairs to predict whether two addresses refer to the same place.

The similarity score barely distinguishes house number 1 from 12. This model compares street, house number, suffix
and postcode separately, and learns a weight for each feature.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    length,
    levenshtein,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    try_divide,
)

from siteledger.defaults import MATCH_THRESHOLD
from siteledger.functions.addresses import (
    extract_number_part,
    extract_postcode,
    standardize_address,
    extract_street,
)
from siteledger.functions.numbers import percentage
from siteledger.plans.learning.training import (
    data_split,
    publish_predictions,
    with_predicted_probability,
)
from siteledger.plans.matching.evaluation import read_address_pairs, score_address_pairs
from siteledger.session import materialize, new_scratch_folder
from siteledger.sources.outputs import SECTOR_COLUMN, JobResult
from siteledger.sources.tables import table_path


def parse_address(address: str) -> Column:
    """Parse a short or long address into a struct of `street`, house `number`, `suffix` and `postcode`."""
    short_address = standardize_address(substring_index(address, ",", 1))
    number_part = extract_number_part(short_address)
    return struct(
        regexp_replace(extract_street(short_address), r" nr$| ", "").alias("street"),
        regexp_extract(number_part, r"^[0-9]*", 0).alias("number"),
        regexp_replace(number_part, r"^[0-9]+| ", "").alias("suffix"),
        extract_postcode(standardize_address(address)).alias("postcode"),
    )


def with_pair_features(pairs: DataFrame) -> DataFrame:
    """Add a `features` vector that depends only on the two address strings, regardless of their order."""
    a, b = col("_a"), col("_b")
    max_length = greatest(length(a.street), length(b.street))
    street_similarity = 1 - try_divide(levenshtein(a.street, b.street), max_length)
    same_street = street_similarity >= 0.7
    same_number = a.number == b.number
    same_suffix = a.suffix == b.suffix
    feature_exprs = [
        street_similarity,
        same_street,
        same_number,
        same_suffix,
        same_street & same_number,
        same_street & same_number & same_suffix,
        (a.suffix == "") != (b.suffix == ""),
        (a.number == "") | (b.number == ""),
        (a.street == "") | (b.street == ""),
        a.postcode == b.postcode,
        a.postcode != b.postcode,
    ]
    features = array_to_vector(
        array(*(coalesce(expr.cast("double"), lit(0.0)) for expr in feature_exprs))
    )
    parsed = pairs.withColumns(
        {"_a": parse_address("address_a"), "_b": parse_address("address_b")}
    )
    return parsed.select(*pairs.columns, features.alias("features"))


def run_address_match_training(
    spark: SparkSession, pairs: str, output: str
) -> JobResult:
    """Train on labelled address pairs, score all pairs, and report accuracy against the fixed-threshold baseline."""
    split = data_split("same_place", col("pair_id") % 5 == 0)
    examples = materialize(
        with_pair_features(read_address_pairs(spark, pairs).select("*", split))
    )
    scored = with_predicted_probability(
        examples, "same_place", "probability", output, penalty=0.01
    ).drop("features")
    return publish_predictions(
        scored.withColumn("predicted", col("probability") >= 0.5),
        output,
        _compute_accuracy_metrics,
    )


def _compute_accuracy_metrics(tested: DataFrame) -> DataFrame:
    def accuracy(prediction: Column) -> Column:
        return percentage(count_if(prediction == col("same_place")), count("*"))

    return score_address_pairs(tested).agg(
        lit("").alias(SECTOR_COLUMN),
        count("*").alias("test_pairs"),
        accuracy(col("predicted")).alias("accuracy_pct"),
        accuracy(col("score") >= MATCH_THRESHOLD).alias("threshold_accuracy_pct"),
    )


def learn_address_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the model and return the predicted match probability for each address pair."""
    pairs = table_path(data_dir, "address_pairs")
    result = run_address_match_training(
        spark, pairs, new_scratch_folder(spark, "address-match")
    )
    return result.rows.select("pair_id", "data_split", "probability", "predicted")
