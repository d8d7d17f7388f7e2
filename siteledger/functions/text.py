"""Whitespace and token helpers. Spark's `trim` only removes U+0020; registers also contain tabs and no-break spaces."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    btrim,
    coalesce,
    concat_ws,
    greatest,
    length,
    lit,
    lower,
    overlay,
    regexp_extract_all,
    regexp_replace,
    sequence,
    split,
    transform,
    trim,
)

from siteledger.functions import ColumnOrName

# Every character with the Unicode property White_Space.
WHITE_SPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)


def or_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is null, empty or only whitespace."""
    return strip(or_empty(text)) == ""


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase and trim the text, collapsing each run of whitespace to a single space."""
    return trim(regexp_replace(lower(text), r"(?U)\s+", " "))


def concat_null_as_empty(separator: str, *parts: ColumnOrName) -> Column:
    """Concatenate strings with a separator, treating nulls as empty rather than skipping them like `concat_ws`."""
    return concat_ws(separator, *map(or_empty, parts))


def tokens(text: ColumnOrName) -> Column:
    """Split the text on spaces and drop empty tokens."""
    return array_remove(split(text, " "), "")


def character_ngrams(text: ColumnOrName, size: int) -> Column:
    """Return the distinct character n-grams of `size` code points."""
    return array_distinct(regexp_extract_all(text, lit(f"(?s)(?=(.{{{size}}}))."), 1))


def deletion_variants(text: ColumnOrName, size: int) -> Column:
    """Return every string obtained by deleting `size` consecutive code points."""
    starts = sequence(lit(1), greatest(length(text) - size + 1, lit(1)))
    return transform(starts, lambda start: overlay(text, lit(""), start, size))
