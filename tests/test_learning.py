"""Tests that evaluate the ML models on holdout data."""

import numpy as np
import pytest

from siteledger.plans.learning.address_match import (
    learn_address_match,
    run_address_match_training,
)
from siteledger.plans.learning.closures import predict_closure, run_closure_training
from siteledger.plans.learning.sectors import (
    predict_sector_from_name,
    run_name_sector_training,
    run_program_sector_training,
)
from siteledger.sources.tables import table_path
from siteledger.taxonomy import SECTORS
from tests.support import (
    assert_same_rows,
    to_dicts,
    duckdb_result,
    collect_metrics,
    make_record,
    read_input_rows,
    get_test_data_dir,
    tuples,
    write_tables,
)


def get_holdout_rows(result) -> list[dict]:
    return [row for row in to_dicts(result.rows) if row["data_split"] == "test"]


def test_address_match_model_outperforms_fixed_threshold(spark, tmp_path):
    result = run_address_match_training(
        spark, table_path(get_test_data_dir("sf0.01"), "address_pairs"), str(tmp_path)
    )
    accuracy = 100 * np.mean(
        [row["predicted"] == row["same_place"] for row in get_holdout_rows(result)]
    )
    metrics = collect_metrics(result)
    assert metrics[None, "accuracy_pct", None] == pytest.approx(accuracy, abs=0.05)
    assert accuracy >= 90 > metrics[None, "threshold_accuracy_pct", None]


def test_holdout_labels_do_not_leak_into_address_match_model(spark, awkward, tmp_path):
    def flip_holdout_label(pair):
        is_held_out = pair["pair_id"] % 5 == 0 and pair["same_place"] is not None
        return {**pair, "same_place": not pair["same_place"]} if is_held_out else pair

    original_predictions = learn_address_match(spark, awkward).toArrow()
    assert all(0 <= row["probability"] <= 1 for row in to_dicts(original_predictions))
    flipped_data_dir = write_tables(
        tmp_path,
        address_pairs=map(
            flip_holdout_label, read_input_rows(awkward, "address_pairs")
        ),
    )
    assert_same_rows(learn_address_match(spark, flipped_data_dir), original_predictions)


@pytest.mark.parametrize(
    "job, table",
    [
        (run_name_sector_training, "register_records"),
        (run_program_sector_training, "program_records"),
    ],
)
def test_sectors_are_predicted_from_text(spark, tmp_path, job, table):
    result = job(spark, table_path(get_test_data_dir("sf0.01"), table), str(tmp_path))
    rows = get_holdout_rows(result)
    assert len(rows) >= 300
    assert (
        np.mean([row["predicted_sector"] == row["known_sector"] for row in rows])
        >= 0.87
    )
    assert all(0.25 <= row["confidence"] <= 1 for row in rows)
    assert collect_metrics(result)["higher", "test_rows", None] == sum(
        row["known_sector"] == "higher" for row in rows
    )
    assert spark.read.parquet(f"{tmp_path}/model").columns == ["word", *SECTORS]


@pytest.mark.parametrize(
    "number, expected", [("A1", ("secondary", 1.0)), ("A5-01", (None, None))]
)
def test_only_sectors_seen_in_training_are_predicted(spark, tmp_path, number, expected):
    records = [
        make_record(nr_administratie=number),
        make_record(code_soort="?", naam_volledig=""),
        make_record(naam_volledig=None),
    ]
    predictions_df = predict_sector_from_name(
        spark, write_tables(tmp_path, register_records=records)
    )
    assert tuples(predictions_df, "predicted_sector", "confidence") == [expected] * 2


def test_closed_institutions_get_higher_risk_scores(spark, tmp_path):
    result = run_closure_training(
        spark, table_path(get_test_data_dir("sf0.1"), "register_records"), str(tmp_path)
    )
    rows = get_holdout_rows(result)
    closed_scores, open_scores = (
        np.array([row["risk"] for row in rows if row["closed"] is label])
        for label in (True, False)
    )
    auc_pct = 50 + 50 * np.sign(closed_scores[:, None] - open_scores).mean()
    assert auc_pct >= 65
    assert collect_metrics(result)[None, "rightly_ranked_pct", None] == pytest.approx(
        auc_pct, abs=0.1
    )


def test_closure_labels_and_splits(spark, awkward):
    predictions = predict_closure(spark, awkward).toArrow()
    assert_same_rows(
        predictions.drop_columns("risk"), duckdb_result(awkward, "closure_labels")
    )
    assert all(0 <= row["risk"] <= 1 for row in to_dicts(predictions))


def test_single_class_training_data_still_produces_risk_scores(spark, tmp_path):
    folder = write_tables(
        tmp_path, register_records=[make_record(), make_record(nr_administratie="A5")]
    )
    assert all(
        0 <= row["risk"] <= 0.5 for row in to_dicts(predict_closure(spark, folder))
    )
