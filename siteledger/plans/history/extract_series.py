"""Build SCD Type 2 map layers of location history from a series of dated register extracts.

Each extract is a full register snapshot as of the date in its file name, and locations are derived per snapshot. A layer
has one row per run of consecutive snapshots in which a location is unchanged, with validity dates for a GIS time slider.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    equal_null,
    isnotnull,
    lag,
    lead,
    lit,
    regexp_substr,
    replace,
    row_number,
    try_to_date,
    when,
)

from siteledger.operators.picks import first_per_key
from siteledger.operators.skew import lookup_join
from siteledger.plans.geocoding.gazetteer import (
    deduplicate_gazetteer,
    with_gazetteer_coordinates,
)
from siteledger.plans.locations.building import (
    LOCATION_KEY,
    build_location_records,
    recency_order,
)
from siteledger.plans.register.cleaning import clean_records
from siteledger.session import materialize_sized, scratch_scope
from siteledger.sources.csv_files import write_csv
from siteledger.sources.deliveries import LAYOUTS, read_deliveries
from siteledger.sources.extract_store import ExtractStore
from siteledger.sources.outputs import (
    SECTOR_COLUMN,
    JobResult,
    SectorOutput,
    build_count_metrics,
)
from siteledger.sources.schemas import (
    DATE,
    DOUBLE,
    REGISTER_FIELDS,
    TEXT,
    build_schema,
    string_fields,
)
from siteledger.sources.tables import read_table_at, read_type_codes
from siteledger.taxonomy import GEOCODED_SECTORS, SECTORS

# Matches the date in a file name such as register_2012-12-31.csv or register_20121231.csv.
FILENAME_DATE_PATTERN = r"(?<![0-9])[0-9]{4}(-?)[0-9]{2}\1[0-9]{2}(?![0-9])"

# A change in any of these columns starts a new validity period.
TRACKED_COLUMNS = ("nr_administratie", "naam_volledig", "code_soort", "temporal_status")

# Orders records across all stored extracts. Sorting uses the extract number in place of its file name.
_SERIES_ORDER_COLUMNS = ("extract_no", "record_no")

HISTORY_LAYERS_SCHEMA = build_schema(
    **string_fields(LOCATION_KEY),
    valid_from=DATE,
    valid_to=DATE,
    **string_fields(["first_extract", *TRACKED_COLUMNS]),
    latitude=DOUBLE,
    longitude=DOUBLE,
)


def get_series_store(spark: SparkSession, store: str) -> ExtractStore:
    """Return the store of raw extracts written by `load_series`."""
    return ExtractStore(spark, store, build_schema(**string_fields(REGISTER_FIELDS)))


def parse_extract_date() -> Column:
    """Parse the date from `file_name`, returning null if there is none."""
    return try_to_date(
        replace(regexp_substr("file_name", lit(FILENAME_DATE_PATTERN)), lit("-")),
        "yyyyMMdd",
    )


def list_extracts(series_store: ExtractStore) -> DataFrame:
    """Return the `file_name`, `day`, number of `records` and `content_hash` of each stored extract."""
    return series_store.extracts().select(
        "file_name", parse_extract_date().alias("day"), "records", "content_hash"
    )


@scratch_scope()
def load_series(spark: SparkSession, extracts: str, store: str) -> DataFrame:
    """Load dated register extracts into a store, keyed by full file name, and return the errors for rejected files.

    Reloading a file name overwrites only that file's records. Malformed or undated extracts leave stored records
    unchanged. A manifest is written to `extracts` in the store.
    """
    parsed = read_deliveries(spark, extracts, LAYOUTS["register"])
    series_store = get_series_store(spark, store)
    is_dated = isnotnull(parse_extract_date())
    status = when(is_dated, col("file_status")).otherwise("undated")
    validated_files = parsed.files.withColumns(
        {"file_status": status, "is_sound": col("is_sound") & is_dated}
    )
    errors = series_store.load(parsed.only(validated_files)).faults
    write_csv(
        list_extracts(series_store).orderBy("day", "file_name"), f"{store}/extracts"
    )
    return errors


def build_daily_locations(records: DataFrame, type_codes: DataFrame) -> DataFrame:
    """Build locations from raw records as of each `day`. Extracts with the same date are ordered by file name."""
    cleaned = clean_records(
        records, type_codes, col("day"), [*_SERIES_ORDER_COLUMNS, "day", "next_day"]
    )
    keys = [*LOCATION_KEY[::-1], "day"]
    return first_per_key(
        build_location_records(cleaned, type_codes),
        keys,
        recency_order(_SERIES_ORDER_COLUMNS),
    )


def collapse_unchanged_snapshots(locations: DataFrame) -> DataFrame:
    """Collapse consecutive snapshots with equal `TRACKED_COLUMNS` into their first row, adding `valid_to`.

    `build_daily_locations` yields one row per location and day, so window partitions stay small even for a hot
    address with a third of all records.
    """
    # Reuse one window so each task sorts only once. Compare columns individually, because wrapping them in a struct
    # would shuffle and sort a second copy.
    window = Window.partitionBy(*LOCATION_KEY[::-1]).orderBy("day")
    unchanged = (equal_null(name, lag(name).over(window)) for name in TRACKED_COLUMNS)
    continues_period = reduce(
        Column.__and__, unchanged, equal_null("day", lag("next_day").over(window))
    )
    # After filtering to period boundaries, the first row of a multi-row period is directly followed by its last row.
    valid_to = when(col("is_last"), col("next_day")).otherwise(
        lead("next_day").over(window)
    )
    return (
        locations.withColumn("is_first", ~continues_period)
        .withColumn("is_last", lead("is_first", default=True).over(window))
        .filter(col("is_first") | col("is_last"))
        .withColumn("valid_to", valid_to)
        .filter("is_first")
        .drop("is_first", "is_last")
    )


def build_history_layers(
    series_store: ExtractStore, type_codes: DataFrame, gazetteer: DataFrame
) -> DataFrame:
    """Build `HISTORY_LAYERS_SCHEMA` rows from all stored extracts. Primary-sector locations are not geocoded."""
    calendar = _build_extract_calendar(series_store)
    records = lookup_join(
        series_store.read(), calendar, ["file_name"], "inner", spread_by=["record_no"]
    )
    geocoded = with_gazetteer_coordinates(
        collapse_unchanged_snapshots(build_daily_locations(records, type_codes)),
        deduplicate_gazetteer(gazetteer),
    )
    coordinates = {
        name: when(col(SECTOR_COLUMN).isin(*GEOCODED_SECTORS), col(name))
        for name in ("latitude", "longitude")
    }
    history = geocoded.withColumns(coordinates).join(
        calendar.select("extract_no", "file_name"), "extract_no"
    )
    return history.withColumnsRenamed(
        {"day": "valid_from", "file_name": "first_extract"}
    ).select(*HISTORY_LAYERS_SCHEMA.names)


def _build_extract_calendar(series_store: ExtractStore) -> DataFrame:
    """Return `extract_no` (in file name order), `day` and `next_day` (the next extract date), including empty extracts."""
    extracts = list_extracts(series_store).select("file_name", "day")
    # These unpartitioned windows are bounded by the number of extracts, regardless of the record count.
    days = (
        extracts.select("day")
        .distinct()
        .withColumn("next_day", lead("day").over(Window.orderBy("day")))
    )
    numbered = extracts.withColumn(
        "extract_no", row_number().over(Window.orderBy("file_name"))
    )
    return materialize_sized(numbered.join(days, "day"))


@scratch_scope()
def run_extract_series(
    spark: SparkSession,
    extracts: str,
    store: str,
    gazetteer: str,
    output: str,
    type_codes: str | None = None,
) -> JobResult:
    """Add dated register extracts to a store and write history map layers from all stored extracts.

    The layers are unaffected by load order or repeated loads. The report counts rejected extracts by reason, and
    `faults` in the store records where each failed validation.
    """
    errors = load_series(spark, extracts, store).withColumn(
        SECTOR_COLUMN, lit(None).cast(TEXT)
    )
    points = read_table_at(spark, gazetteer, "gazetteer")
    layers = build_history_layers(
        get_series_store(spark, store), read_type_codes(spark, type_codes), points
    )

    def sort_for_csv(_: str, df: DataFrame) -> DataFrame:
        return df.orderBy(*LOCATION_KEY[::-1], "valid_from")

    def build_report(df: DataFrame) -> Sequence[DataFrame]:
        metric_columns = {"runs_begun": "valid_from", "runs_ended": "valid_to"}
        return [
            build_count_metrics(df, metric_columns),
            build_count_metrics(errors, {"rejected_extracts": "reason"}),
        ]

    return SectorOutput(spark, output, HISTORY_LAYERS_SCHEMA).publish(
        SECTORS, lambda _: layers, sort_for_csv, build_report
    )
