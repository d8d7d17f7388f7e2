"""Shared helpers for model training jobs. Each job writes `model`, `table` and `report` to its output folder."""

from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, right, when

from siteledger.functions import ColumnOrName
from siteledger.session import materialize
from siteledger.sources.outputs import JobResult, unpivot_metrics, write_report
from siteledger.sources.staging import staged
from siteledger.sources.tables import write_table


def data_split(label: ColumnOrName, is_holdout: Column) -> Column:
    """Return 'unlabelled' if the label is null, 'test' if `is_holdout` is true, and 'train' otherwise."""
    return (
        when(isnull(label), "unlabelled")
        .when(is_holdout, "test")
        .otherwise("train")
        .alias("data_split")
    )


def is_held_out(identifier: ColumnOrName) -> Column:
    """Hold out about one in five identifiers. Splitting by identifier keeps an entity's versions in the same split."""
    return right(identifier, lit(1)).isin("0", "5")


def in_split(split_name: str) -> Column:
    """Return whether a row belongs to the given `data_split`."""
    return col("data_split") == split_name


def with_predicted_probability(
    df: DataFrame, label_column: str, output_column: str, output: str, penalty: float
) -> DataFrame:
    """Fit logistic regression on the training rows' `features` and add the positive-class probability as `output_column`.

    Duplicate examples are first aggregated into one weighted row. The model is saved, then reloaded for scoring.
    If there are no training rows, no model is saved and the probability defaults to 0.5.
    """
    grouped = df.filter(in_split("train")).groupBy(
        "features", col(label_column).cast("double").alias("label")
    )
    weighted_examples = materialize(grouped.count())
    if weighted_examples.isEmpty():
        return df.withColumn(output_column, lit(0.5))
    regression = LogisticRegression(
        family="binomial", weightCol="count", regParam=penalty, maxIter=30, tol=1e-4
    )
    with staged(df.sparkSession, f"{output}/model") as staging_path:
        regression.fit(weighted_examples).save(staging_path)
    scored = LogisticRegressionModel.load(f"{output}/model").transform(df)
    return scored.select(
        *df.columns, vector_to_array("probability")[1].alias(output_column)
    )


def publish_predictions(
    predictions: DataFrame, output: str, evaluate: Callable[[DataFrame], DataFrame]
) -> JobResult:
    """Write predictions and report the per-sector metrics that `evaluate` computes on the test split."""
    saved_predictions = write_table(predictions, f"{output}/table")
    return JobResult(
        saved_predictions,
        write_report(
            output,
            unpivot_metrics(evaluate(saved_predictions.filter(in_split("test")))),
        ),
    )
