"""Status and duration expressions for records with start and end dates. A null end date means open-ended."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, datediff, isnull, lit, rint, when

from siteledger.functions import ColumnOrName, as_column
from siteledger.functions.dates import decade_label

DAYS_PER_YEAR = 365.25


def is_active(end: ColumnOrName, as_of: date | Column) -> Column:
    """Check whether `end` is null or after `as_of`. The start date is ignored, so planned openings count as active."""
    return coalesce(as_column(end) > as_of, lit(True))


def in_operation(start: ColumnOrName, end: ColumnOrName, as_of: date) -> Column:
    """Check whether the period has started and not yet ended on `as_of`."""
    return coalesce(as_column(start) <= as_of, lit(False)) & is_active(end, as_of)


def has_valid_period(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Check that `start` is not null and that `end`, if present, is not before it."""
    return coalesce(coalesce(end, start) >= as_column(start), lit(False))


def temporal_status(active: ColumnOrName) -> Column:
    """Return the status label used in the location tables."""
    return when(as_column(active), "Active").otherwise("Historical")


def location_status(end: ColumnOrName, as_of: date) -> Column:
    """Return the status label used in the map export."""
    return when(is_active(end, as_of), "Active").otherwise("Closed")


def audit_status(raw_end: ColumnOrName) -> Column:
    """Return the audit status label. Any non-null end value counts as ended, even a future or unparseable one."""
    return when(isnull(raw_end), "Active").otherwise("Historical")


def duration_in_year_tenths(
    start: ColumnOrName, end: ColumnOrName, as_of: date
) -> Column:
    """Return the duration in integer tenths of a year, so sums are exact regardless of row order.

    Future end dates are not capped, and an end date before the start date gives a negative value.
    """
    days = datediff(coalesce(end, lit(as_of)), start)
    return rint(days * 10 / DAYS_PER_YEAR).cast("long")


def years_of_operation(start: ColumnOrName, end: ColumnOrName, as_of: date) -> Column:
    """Return the years from `start` to `end` (or `as_of` if `end` is null), rounded to one decimal place."""
    return duration_in_year_tenths(start, end, as_of) / 10


def operation_period(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Format the period as a label, e.g. '1995-08-01 to Present'. Return null if `start` is null."""
    end_label = coalesce(as_column(end).cast("string"), lit("Present"))
    return concat(as_column(start).cast("string"), lit(" to "), end_label)


def lifecycle_fields(
    start: ColumnOrName, end: ColumnOrName, as_of: date
) -> dict[str, Column]:
    """Return the derived columns used to style and filter maps."""
    return {
        "years_of_operation": years_of_operation(start, end, as_of),
        "decade_opened": decade_label(start),
        "decade_closed": decade_label(end),
        "operation_period": operation_period(start, end),
    }
