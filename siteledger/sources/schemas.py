"""Input table schemas."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from siteledger.taxonomy import TYPE_CODE_COLUMNS

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIMESTAMP = TimestampType()


class InputError(ValueError):
    """Raised when an input is invalid."""


class MissingColumnsError(InputError):
    """Raised when an input is missing required columns."""


class UnknownLayoutError(InputError):
    """Raised when a directory has no data in a recognized layout, or only uncommitted output."""


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


def string_fields(names: Iterable[str]) -> dict[str, DataType]:
    """Map each column name to the string type, for unpacking into `build_schema`."""
    return dict.fromkeys(names, TEXT)


def require_columns(
    df: DataFrame, required_columns: Iterable[str], source: str
) -> None:
    """Raise `MissingColumnsError` listing any required columns missing from `df`."""
    actual_columns = {name.lower() for name in df.columns}
    if missing := [name for name in required_columns if name not in actual_columns]:
        raise MissingColumnsError(f"{source} lacks the columns {', '.join(missing)}")


ADDRESS_FIELDS = ("naam_straat_vest", "nr_huis_vest", "nr_huis_toev_vest")
REGISTER_DATE_FIELDS = (
    "dt_in_bedrijf",
    "dt_uit_bedrijf",
    "dt_begin_record",
    "dt_einde_record",
)
REGISTER_FIELDS = (
    "nr_administratie",
    "code_functie",
    "code_soort",
    "naam_volledig",
    *ADDRESS_FIELDS,
    "postcode_vest",
    "naam_plaats_vest",
    "provincie_vest",
    *REGISTER_DATE_FIELDS,
    "code_stand_record",
)

PROGRAM_DATE_FIELDS = ("begindatum", "einddatum", "datum_laatste_wijziging")
PROGRAM_FIELDS = (
    "onderwijssector",
    "onderwijstype",
    "soort_opleiding_mbo",
    "opleidingscode",
    "naam",
    "omschrijving",
    *PROGRAM_DATE_FIELDS,
    "niveau",
    "leerweg",
)

# `source_row` is the row number in the source file and is used as a tiebreaker. Timestamps are UTC instants.
TABLE_SCHEMAS = {
    "register_records": build_schema(source_row=LONG, **string_fields(REGISTER_FIELDS)),
    "register_updates": build_schema(
        update_id=LONG,
        issued_at=TIMESTAMP,
        received_at=TIMESTAMP,
        change_kind=TEXT,
        **string_fields(REGISTER_FIELDS),
    ),
    "program_records": build_schema(source_row=LONG, **string_fields(PROGRAM_FIELDS)),
    "type_codes": build_schema(**string_fields(TYPE_CODE_COLUMNS)),
    "csv_files": build_schema(
        file_id=LONG, file_name=TEXT, dataset=TEXT, file_bytes=BINARY
    ),
    "gazetteer": build_schema(
        address_id=LONG,
        **string_fields(["address", "postcode", "city", "province"]),
        latitude=DOUBLE,
        longitude=DOUBLE,
    ),
    "stored_geocodes": build_schema(
        source_row=LONG,
        sector=TEXT,
        full_address=TEXT,
        latitude=DOUBLE,
        longitude=DOUBLE,
    ),
    "geocoder_calls": build_schema(
        call_id=LONG,
        called_at=TIMESTAMP,
        sector=TEXT,
        full_address=TEXT,
        outcome=TEXT,
        latitude=DOUBLE,
        longitude=DOUBLE,
        latency_ms=INT,
    ),
    "address_pairs": build_schema(
        pair_id=LONG, address_a=TEXT, address_b=TEXT, same_place=BOOLEAN
    ),
}
