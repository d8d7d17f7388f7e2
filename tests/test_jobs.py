"""End-to-end tests for the batch jobs: output files, reports and failure handling."""

import logging
from pathlib import Path

import pytest

from siteledger import cli
from siteledger.plans.export import end_to_end
from siteledger.plans.geocoding.gazetteer import run_geocoding
from siteledger.plans.locations.building import load_locations, write_sorted_by_recency
from siteledger.plans.programs.cleaning import run_program_cleaning
from siteledger.plans.register.audit import AUDITED_FIELDS, run_audit
from siteledger.plans.register.cleaning import run_register_cleaning
from siteledger.plans.register.validation import run_validation
from siteledger.sources.extracts import MalformedExtractError
from siteledger.sources.outputs import read_report
from siteledger.sources.schemas import (
    PROGRAM_FIELDS,
    REGISTER_FIELDS,
    MissingColumnsError,
)
from siteledger.sources.tables import table_path
from tests.support import (
    assert_same_rows,
    read_csv_rows,
    to_csv_text,
    collect_metrics,
    get_file_mtimes,
    read_parquet_rows,
    make_record,
    read_input_rows,
    tuples,
    write_tables,
)

RECORDS = [
    make_record(),
    make_record(
        nr_administratie="A2", dt_in_bedrijf="01-08-2005", dt_uit_bedrijf="31-07-2015"
    ),
    make_record(
        nr_administratie="A3",
        naam_straat_vest="Molenlaan",
        nr_huis_vest="7",
        dt_in_bedrijf="01-08-2010",
    ),
    make_record(nr_administratie="B1", code_soort="BAS"),
    make_record(nr_administratie="C1", code_soort="HBOS", postcode_vest=None),
    make_record(nr_administratie=None, code_soort="XXX"),
]
GAZETTEER = [
    {"address": "KERKSTR. 1", "postcode": "1000AB", "latitude": 52.0, "longitude": 5.0}
]


@pytest.fixture(scope="module")
def inputs(tmp_path_factory) -> dict[str, str]:
    folder = tmp_path_factory.mktemp("inputs")
    (folder / "register.csv").write_text(to_csv_text(REGISTER_FIELDS, RECORDS))
    gazetteer_path = table_path(write_tables(folder, gazetteer=GAZETTEER), "gazetteer")
    return {"register": str(folder / "register.csv"), "gazetteer": gazetteer_path}


@pytest.fixture(scope="module")
def finished(spark, inputs, tmp_path_factory) -> Path:
    """Run all four stages through the CLI without interruption and return the output directory."""
    output_dir = tmp_path_factory.mktemp("finished")
    options = {**inputs, "output": output_dir, "as-of": "2025-01-21"}
    assert (
        cli.main(
            [
                "register-to-gis",
                *(f"--{name}={value}" for name, value in options.items()),
            ]
        )
        == 0
    )
    return output_dir


def test_register_cleaning_preserves_all_rows_and_whitespace(finished):
    rows = sorted(
        read_csv_rows(finished / "register/csv"), key=lambda row: row["source_row"]
    )
    assert [row["education_sector"] for row in rows] == [
        *["secondary"] * 3,
        "primary",
        "higher",
        "",
    ]
    assert (rows[0]["full_address"], rows[0]["dt_in_bedrijf"]) == (
        "Kerkstraat 1 ",
        "1995-08-01",
    )


def test_location_files_are_sorted_newest_first_and_skip_empty_sectors(finished):
    rows = read_csv_rows(finished / "locations/csv/secondary")
    assert [row["nr_administratie"] for row in rows] == ["A3", "A2"]
    assert {row["education_sector"] for row in rows} == {"secondary"}
    assert sorted(path.name for path in (finished / "locations/csv").iterdir()) == [
        "higher",
        "primary",
        "secondary",
    ]


def test_geocode_files_include_query_and_exclude_primary_sector(finished):
    assert [
        tuple(row.values())
        for row in read_csv_rows(finished / "geocodes/csv/secondary")
    ] == [
        ("Molenlaan 7 , 1000AB, Velmen, Noord, Netherlands", "", ""),
        ("Kerkstraat 1 , 1000AB, Velmen, Noord, Netherlands", "52.0", "5.0"),
    ]
    assert not (finished / "geocodes/csv/primary").exists()


def test_reports_contain_expected_metrics(spark, finished):
    expected = {
        "register": {
            (None, "unknown_code", "XXX"): 1,
            ("secondary", "is_active", "false"): 1,
            ("higher", "missing_postcode_vest", None): 1,
        },
        "locations": {
            ("secondary", "duplicates_removed", None): 1,
            ("secondary", "temporal_status", "Active"): 1,
        },
        "geocodes": {
            ("secondary", "outcome", "not_found"): 1,
            ("higher", "outcome", "unusable_address"): 1,
        },
        "export": {
            ("secondary", "coverage_pct", None): 50.0,
            ("secondary", "mean_years", None): 12.3,
        },
        "": {
            ("secondary", "locations", "rows_in"): 3,
            ("secondary", "locations", "rows_out"): 2,
        },
    }
    for stage, metrics in expected.items():
        assert (
            metrics.items()
            <= collect_metrics(read_report(spark, str(finished / stage))).items()
        )


def test_restart_resumes_at_first_incomplete_stage(
    spark, inputs, finished, tmp_path, monkeypatch
):
    def interrupted_geocoding(spark, locations, gazetteer, output):
        run_geocoding(spark, locations, gazetteer, output, ["higher"])
        raise InterruptedError

    def run_pipeline(**overrides):
        return end_to_end.run_register_to_gis(
            spark, **inputs, output=str(tmp_path), **overrides
        )

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(end_to_end, "run_geocoding", interrupted_geocoding)
        run_pipeline()
    upstream_mtimes = get_file_mtimes(tmp_path / "register") | get_file_mtimes(
        tmp_path / "locations"
    )

    run_pipeline()
    assert upstream_mtimes.items() <= get_file_mtimes(tmp_path).items()
    for folder in (
        "geocodes/csv/secondary",
        "export/csv/secondary",
        "export/csv/higher",
    ):
        assert read_csv_rows(tmp_path / folder) == read_csv_rows(finished / folder)

    geocode_mtimes = get_file_mtimes(tmp_path / "geocodes")
    assert tuples(run_pipeline(threshold=95).rows, "latitude") == [(None,)] * 4
    assert get_file_mtimes(tmp_path / "geocodes") == geocode_mtimes


def test_pipeline_matches_across_postcodes_with_sector_wide_search(
    spark, inputs, tmp_path
):
    folder = write_tables(
        tmp_path,
        register_records=[
            make_record(),
            make_record(postcode_vest=None, nr_huis_toev_vest="A"),
        ],
    )
    register_path = table_path(folder, "register_records")
    output_dir = f"{tmp_path}/out"
    result = end_to_end.run_register_to_gis(
        spark, register_path, inputs["gazetteer"], output_dir, search="sector-wide"
    )
    assert tuples(result.rows, "postcode_vest", "match_method") == [
        ("", "fuzzy"),
        ("1000AB", "fuzzy"),
    ]


def test_changed_input_invalidates_its_stage_and_downstream_stages(spark, tmp_path):
    source = tmp_path / "source.txt"
    executed_stages = []

    def run_stages() -> str:
        def make_job(name):
            return lambda: executed_stages.append(name) or end_to_end.JobResult(
                None, None
            )

        executed_stages.clear()
        inputs = {"a": [], "b": [str(source)], "c": []}
        stages = [
            end_to_end.Stage(f"{tmp_path}/{name}", make_job(name), inputs[name])
            for name in inputs
        ]
        end_to_end.run_pending_stages(spark, stages)
        return "".join(executed_stages)

    source.write_text("one")
    assert [run_stages(), run_stages()] == ["abc", ""]
    source.write_text("three")
    assert run_stages() == "bc"


def test_unknown_type_codes_log_a_warning(spark, inputs, tmp_path, caplog):
    with caplog.at_level(logging.WARNING):
        run_register_cleaning(spark, inputs["register"], str(tmp_path))
    assert "1 records have an unknown type code" in caplog.text


def test_missing_columns_fail_cleaning_but_audit_requires_only_audited_fields(
    spark, tmp_path
):
    (tmp_path / "register.csv").write_text(to_csv_text(AUDITED_FIELDS, RECORDS))
    with pytest.raises(MissingColumnsError, match="naam_volledig, naam_straat_vest"):
        run_register_cleaning(spark, f"{tmp_path}/register.csv", f"{tmp_path}/out")
    assert (
        cli.main(
            [
                "clean-register",
                f"--register={tmp_path}/register.csv",
                f"--output={tmp_path}/out",
            ]
        )
        == 1
    )
    assert not (tmp_path / "out").exists()

    audit_rows = tuples(run_audit(spark, f"{tmp_path}/register.csv"))
    assert ("total", "vocational", "", "", 0) in audit_rows
    assert "province" not in {row[0] for row in audit_rows}


def test_malformed_extract_fails_cleaning_without_modifying_output(
    spark, finished, tmp_path
):
    # Deliberately corrupted for this test.
    (tmp_path / "register.csv").write_text(
        to_csv_text(REGISTER_FIELDS, RECORDS).replace("Molenlaan", "Molen, laan")
    )
    original_mtimes = get_file_mtimes(finished / "register")
    with pytest.raises(
        MalformedExtractError,
        match="register.csv has more fields than its header in record 3",
    ):
        run_register_cleaning(spark, f"{tmp_path}/register.csv", f"{finished}/register")
    assert get_file_mtimes(finished / "register") == original_mtimes


def test_program_cleaning_converts_windows_1252_to_utf_8(spark, tmp_path):
    programs = [
        {
            "onderwijssector": "VE",
            "onderwijstype": "VAVO",
            "opleidingscode": "007",
            "naam": "’t Café €",
        }
    ]
    (tmp_path / "programs.csv").write_bytes(
        to_csv_text(PROGRAM_FIELDS, programs).replace("_", " ").encode("cp1252")
    )
    result = run_program_cleaning(spark, f"{tmp_path}/programs.csv", f"{tmp_path}/out")
    (row,) = read_csv_rows(tmp_path / "out/csv")
    assert {
        "education_sector": "vocational",
        "education_type": "",
        **programs[0],
    }.items() <= row.items()
    assert collect_metrics(result)["vocational", "is_active", "true"] == 1


def test_validation_writes_each_record_unchanged_to_exactly_one_partition(
    spark, awkward, tmp_path
):
    run_validation(spark, table_path(awkward, "register_records"), str(tmp_path))
    valid_rows, quarantined_rows = (
        read_parquet_rows(tmp_path / f"records/verdict={verdict}")
        for verdict in ("sound", "quarantine")
    )
    assert valid_rows and not any([row.pop("broken_rules") for row in valid_rows])
    assert all([row.pop("broken_rules") for row in quarantined_rows])
    assert sorted(
        valid_rows + quarantined_rows, key=lambda row: row["source_row"]
    ) == read_input_rows(awkward, "register_records")


def test_part_files_sorted_by_name_preserve_recency_order(
    spark, awkward, tmp_path, as_on_a_cluster
):
    write_sorted_by_recency(load_locations(spark, awkward), str(tmp_path))
    partition_dirs = list((tmp_path / "table").glob("education_sector=*"))
    assert len(partition_dirs) == 4 < len(list(tmp_path.rglob("part-*")))
    for partition_dir in partition_dirs:
        ranks = [row["recency_rank"] for row in read_parquet_rows(partition_dir)]
        assert ranks == list(range(1, len(ranks) + 1))


def test_query_command_writes_parquet_and_csv(spark, awkward, tmp_path):
    assert (
        cli.main(
            [
                "query",
                "--name=unknown_codes",
                f"--data-dir={awkward}",
                f"--output={tmp_path}",
                "--csv",
            ]
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/table"),
        cli.QUERIES["unknown_codes"](spark, awkward).toArrow(),
    )
    assert len(read_csv_rows(tmp_path / "csv")) == 5
