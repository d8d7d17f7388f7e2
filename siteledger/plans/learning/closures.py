"""Predict institution closures within a period from features known at the start of that period."""

from datetime import date

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    greatest,
    lit,
    log,
    log1p,
    max_by,
    rint,
    sort_array,
    struct,
    try_divide,
)

from siteledger.defaults import PERIOD_END, PERIOD_START
from siteledger.functions import ColumnOrName
from siteledger.functions.dates import parse_date
from siteledger.functions.lifecycle import DAYS_PER_YEAR
from siteledger.functions.text import normalize_text
from siteledger.operators.columns import with_columns_no_pushdown
from siteledger.plans.history.snapshots import get_snapshot
from siteledger.plans.learning.training import (
    data_split,
    is_held_out,
    publish_predictions,
    with_predicted_probability,
)
from siteledger.plans.linkage.institutions import parent_number
from siteledger.plans.register.cleaning import with_type_codes
from siteledger.session import materialize, new_scratch_folder
from siteledger.sources.outputs import SECTOR_COLUMN, JobResult
from siteledger.sources.tables import read_register, read_type_codes, table_path

NUM_HASHED_FEATURES = 2**10

# Risk scores are quantized to this many steps when computing ROC AUC, which bounds the number of rows to sort.
RISK_STEPS = 10_000


def build_features_as_of(records: DataFrame, day: date) -> DataFrame:
    """Build institution features from versions started by `day`. Ignore end dates and record state to avoid leakage."""
    versions = with_columns_no_pushdown(
        records, {"began": parse_date("dt_begin_record")}
    ).filter(col("began") <= day)
    latest = max_by(
        struct("code_soort", "provincie_vest", "dt_in_bedrijf"),
        struct("began", "source_row"),
    )
    version_summary = versions.groupBy("nr_administratie").agg(
        latest.alias("latest"),
        count("*").alias("lines"),
        F.min("began").alias("first"),
        F.max("began").alias("last"),
    )

    def log_years_since(start: ColumnOrName) -> Column:
        return log1p(greatest(datediff(lit(day), start), lit(0)) / DAYS_PER_YEAR)

    return version_summary.select(
        "nr_administratie",
        "latest.code_soort",
        normalize_text("latest.provincie_vest").alias("province"),
        (parent_number() != col("nr_administratie")).alias("is_branch"),
        log_years_since(coalesce(parse_date("latest.dt_in_bedrijf"), "first")).alias(
            "age"
        ),
        log_years_since("last").alias("time_unchanged"),
        log("lines").alias("changes"),
    )


def build_closure_examples(
    records: DataFrame, type_codes: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Build `features` for institutions operating on `first_day`, labelled by whether they `closed` by `last_day`."""
    operating = with_type_codes(
        get_snapshot(records, first_day).filter("in_operation"),
        type_codes,
        how="left_semi",
    )
    closure_date = parse_date("dt_uit_bedrijf")
    closed_in_period = (
        count_if((closure_date > first_day) & (closure_date <= last_day)) > 0
    )
    labels = records.groupBy("nr_administratie").agg(closed_in_period.alias("closed"))
    features = build_features_as_of(records, first_day)
    hasher = FeatureHasher(
        inputCols=features.columns[1:],
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    population = features.join(operating, "nr_administratie", "left_semi")
    examples = hasher.transform(population).join(labels, "nr_administratie")
    return examples.select(
        "nr_administratie",
        "closed",
        data_split("closed", is_held_out(parent_number())),
        "features",
    )


def ranking_quality(tested: DataFrame) -> DataFrame:
    """Compute ROC AUC: the percentage of (closed, open) pairs where the closed one has the higher risk. Ties count half."""
    risk_bins = tested.groupBy(rint(col("risk") * RISK_STEPS).alias("step")).agg(
        count_if("closed").alias("closed"), count_if(~col("closed")).alias("unclosed")
    )

    def accumulate_pairs(acc: Column, risk_bin: Column) -> Column:
        concordant, negatives_below = acc[0], acc[1]
        return array(
            concordant + risk_bin.closed * (negatives_below + risk_bin.unclosed / 2),
            negatives_below + risk_bin.unclosed,
        )

    sorted_bins = sort_array(collect_list(struct(*risk_bins.columns)))
    concordant_pairs = aggregate(sorted_bins, lit([0.0, 0.0]), accumulate_pairs)[0]
    return risk_bins.agg(
        lit("").alias(SECTOR_COLUMN),
        (F.sum("closed") + F.sum("unclosed")).alias("test_institutions"),
        try_divide(
            concordant_pairs * 100, F.sum("closed").cast("double") * F.sum("unclosed")
        ).alias("rightly_ranked_pct"),
    )


def run_closure_training(
    spark: SparkSession,
    register: str,
    output: str,
    first_day: date = PERIOD_START,
    last_day: date = PERIOD_END,
    type_codes: str | None = None,
) -> JobResult:
    """Train on closures between two dates, score each institution's closure risk, and report ROC AUC."""
    examples = build_closure_examples(
        read_register(spark, register),
        read_type_codes(spark, type_codes),
        first_day,
        last_day,
    )
    scored = with_predicted_probability(
        materialize(examples), "closed", "risk", output, penalty=0.02
    )
    return publish_predictions(scored.drop("features"), output, ranking_quality)


def predict_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the closure risk of each institution operating at the start of the reporting period."""
    register = table_path(data_dir, "register_records")
    type_codes = table_path(data_dir, "type_codes")
    return run_closure_training(
        spark, register, new_scratch_folder(spark, "closures"), type_codes=type_codes
    ).rows
