"""Date parsing with strict formats, independent of the session's parser settings."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    floor,
    lit,
    regexp_extract,
    regexp_replace,
    when,
    year,
)

from siteledger.functions import ColumnOrName

# Dates that fit in a nanosecond timestamp, so any downstream tool can read the exports. Dates outside this range
# are sentinel values: an end date of 31-12-9999 means open-ended.
VALID_DATE_RANGE = (date(1677, 9, 22), date(2262, 4, 11))

_DAY_FIRST_PATTERN = r"([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})\z"
_ISO_DATE_PATTERN = r"([0-9]{4})-([0-9]{2})-([0-9]{2})\z"
_CATCH_ALL_PATTERN = r"(?s:.+)"


def parse_unbounded_date(text: ColumnOrName) -> Column:
    """Parse a day-month-year string without a range check. Return null if it is malformed or not a valid date."""
    return regexp_replace(
        text, f"{_DAY_FIRST_PATTERN}|{_CATCH_ALL_PATTERN}", "$3-$2-$1"
    ).try_cast("date")


def parse_date(
    text: ColumnOrName, valid_range: tuple[date, date] = VALID_DATE_RANGE
) -> Column:
    """Parse a day-month-year string. Return null if it is malformed, not a valid date or outside `valid_range`."""
    parsed_date = parse_unbounded_date(text)
    return when(parsed_date.between(*valid_range), parsed_date)


def parse_mixed_date(
    text: ColumnOrName, valid_range: tuple[date, date] = VALID_DATE_RANGE
) -> Column:
    """Parse a date like `parse_date`, but also accept ISO dates."""
    pattern = f"{_DAY_FIRST_PATTERN}|{_ISO_DATE_PATTERN}|{_CATCH_ALL_PATTERN}"
    parsed_date = regexp_replace(text, pattern, "$3$4-$2$5-$1$6").try_cast("date")
    return when(parsed_date.between(*valid_range), parsed_date)


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a strict yyyy-MM-dd string. Return null if it is malformed or not a valid date."""
    return regexp_extract(text, rf"\A{_ISO_DATE_PATTERN}", 0).try_cast("date")


def decade(date_col: ColumnOrName) -> Column:
    """Return the year rounded down to a multiple of ten."""
    return (floor(year(date_col) / 10) * 10).cast("int")


def decade_label(date_col: ColumnOrName) -> Column:
    """Format the decade as a label, e.g. '1990s'."""
    return concat(decade(date_col).cast("string"), lit("s"))
