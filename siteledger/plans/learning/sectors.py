"""Predict sectors for records and programmes with unmapped codes, using a text classifier trained on mapped ones.

The model is naive Bayes, stored as a human-readable table with a row per word and a column per sector.
Training is one aggregation, and scoring is one join.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_max,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    exp,
    explode,
    lit,
    log,
    log1p,
    lower,
    regexp_extract_all,
    when,
)

from siteledger.functions import ColumnOrName
from siteledger.functions.numbers import percentage
from siteledger.functions.text import concat_null_as_empty
from siteledger.operators.skew import lookup_join, repartition_small_input
from siteledger.operators.tallies import crosstab
from siteledger.plans.learning.training import (
    data_split,
    in_split,
    is_held_out,
    publish_predictions,
)
from siteledger.plans.linkage.institutions import parent_number
from siteledger.plans.programs.cleaning import with_program_fields
from siteledger.plans.register.cleaning import with_type_codes
from siteledger.session import materialize, new_scratch_folder
from siteledger.sources.outputs import SECTOR_COLUMN, JobResult
from siteledger.sources.tables import (
    read_programs,
    read_register,
    read_type_codes,
    table_path,
    write_table,
)
from siteledger.taxonomy import SECTORS

# Pseudocount added to each word, split across sectors in proportion to their size. Uniform smoothing, as used by
# MLlib, would bias every rare word against the largest sector.
SMOOTHING = 3

# Log weights are stored as fixed-point integers so that sums do not depend on the order of addition.
WEIGHT_SCALE = 1_000_000

# Token appended to every text. Its weight is the sector's prior.
_BIAS_TOKEN = ""


def distinct_words(text: ColumnOrName) -> Column:
    """Tokenize the full text into distinct lowercase words and append the bias token."""
    words = regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]++"), 0)
    return array_append(array_distinct(words), _BIAS_TOKEN)


def fit_word_weights(examples: DataFrame) -> DataFrame:
    """Fit a weight for each `word` in the examples' `text` and each observed `known_sector`.

    Words are counted once per `owner` so that a heavily duplicated record cannot dominate the weights.
    """
    occurrences = examples.select(
        explode(distinct_words("text")).alias("word"), "known_sector", "owner"
    ).distinct()
    counts = materialize(
        crosstab(
            occurrences,
            ["word"],
            "known_sector",
            {sector: sector for sector in SECTORS},
        )
    )
    sector_totals = {
        sector: total
        for sector, total in zip(SECTORS, counts.agg(*map(F.sum, SECTORS)).first())
        if total
    }

    def compute_weight(sector: str) -> Column:
        pseudocount = SMOOTHING * sector_totals[sector] / sum(sector_totals.values())
        weight = when(col("word") == _BIAS_TOKEN, log(sector)).otherwise(
            log1p(col(sector) / pseudocount)
        )
        return (weight * WEIGHT_SCALE).cast("long").alias(sector)

    return counts.select("word", *map(compute_weight, sector_totals))


def classify_sectors(df: DataFrame, model: DataFrame) -> DataFrame:
    """Replace `text` with `predicted_sector` and `confidence` using a `fit_word_weights` model. Rows must be distinct."""
    sectors = model.columns[1:]
    passthrough_columns = [name for name in df.columns if name != "text"]
    if not sectors:
        null_predictions = {
            "predicted_sector": lit(None).cast("string"),
            "confidence": lit(None).cast("double"),
        }
        return df.select(*passthrough_columns).withColumns(null_predictions)
    words = materialize(
        df.select(*passthrough_columns, distinct_words("text").alias("word"))
    ).withColumn("word", explode("word"))
    totals = array(*map(F.sum, sectors)).alias("totals")
    scored = (
        lookup_join(words, model, ["word"], "inner")
        .groupBy(*passthrough_columns)
        .agg(totals)
    )
    max_score = array_max("totals")
    softmax_denominator = sum(
        exp((col("totals")[i] - max_score) / WEIGHT_SCALE) for i in range(len(sectors))
    )
    predicted_sector = element_at(
        lit(sectors), array_position("totals", max_score).cast("int")
    )
    return scored.select(
        *passthrough_columns,
        predicted_sector.alias("predicted_sector"),
        (1 / softmax_denominator).alias("confidence"),
    )


def run_name_sector_training(
    spark: SparkSession, register: str, output: str, type_codes: str | None = None
) -> JobResult:
    """Train on the names of classified register records and predict a sector for every named record."""
    named_records = repartition_small_input(
        read_register(spark, register), "source_row"
    ).dropna(subset=["naam_volledig"])
    classified = with_type_codes(
        named_records, read_type_codes(spark, type_codes), "location_sector"
    )
    return _predict_and_publish(
        classified, col("naam_volledig"), "location_sector", parent_number(), output
    )


def run_program_sector_training(
    spark: SparkSession, programs: str, output: str
) -> JobResult:
    """Train on the names and descriptions of mapped programmes and predict a sector for every programme."""
    mapped = with_program_fields(
        repartition_small_input(
            read_programs(spark, programs), "source_row", bytes_per_core=2**17
        )
    )
    return _predict_and_publish(
        mapped,
        concat_null_as_empty(" ", "naam", "omschrijving"),
        SECTOR_COLUMN,
        "opleidingscode",
        output,
    )


def _predict_and_publish(
    df: DataFrame,
    text: Column,
    label_column: str,
    identifier: ColumnOrName,
    output: str,
) -> JobResult:
    split = data_split(label_column, is_held_out(identifier))
    columns = [
        "source_row",
        col(label_column).alias("known_sector"),
        split,
        text.alias("text"),
    ]
    entity_key = coalesce(identifier, lower(text)).alias("owner")
    model = write_table(
        fit_word_weights(df.select(*columns, entity_key).filter(in_split("train"))),
        f"{output}/model",
    )
    return publish_predictions(
        classify_sectors(df.select(*columns), model), output, _accuracy_by_sector
    )


def _accuracy_by_sector(tested: DataFrame) -> DataFrame:
    correct_count = count_if(col("predicted_sector") == col("known_sector"))
    return tested.groupBy(col("known_sector").alias(SECTOR_COLUMN)).agg(
        count("*").alias("test_rows"),
        percentage(correct_count, count("*")).alias("accuracy_pct"),
    )


def predict_sector_from_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a sector for every named register record from its name alone."""
    register = table_path(data_dir, "register_records")
    type_codes = table_path(data_dir, "type_codes")
    return run_name_sector_training(
        spark, register, new_scratch_folder(spark, "name-sectors"), type_codes
    ).rows


def predict_program_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a sector for every programme from its name and description."""
    programs = table_path(data_dir, "program_records")
    return run_program_sector_training(
        spark, programs, new_scratch_folder(spark, "program-sectors")
    ).rows
