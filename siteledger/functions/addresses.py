"""Column expressions that build, standardize and parse street addresses and postcodes for matching."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    regexp_extract,
    regexp_like,
    regexp_replace,
    regexp_substr,
    replace,
    trim,
    upper,
    when,
)

from siteledger.defaults import COUNTRY
from siteledger.functions import ColumnOrName
from siteledger.functions.text import concat_null_as_empty, or_empty, strip

# Regex replacements that standardize an address, applied in order to lowercase text. The street and number
# patterns also match inside longer words; persisted matches depend on this behaviour.
STANDARDIZATION_RULES = (
    (r"(?U)\s+", " "),
    (r"straat|str\.|str", "straat"),
    (r"nummer|nr\.|nr", "nr"),
    (r"[^\p{L}\p{N}_ ]", ""),
)

# Fast path: most addresses contain only ASCII letters, digits, commas and single spaces. For those, literal
# replacements give the same result several times faster.
_PLAIN_ADDRESS_RULES = (
    ("straat", "str"),
    ("str", "straat"),
    ("nummer", "nr"),
    (",", ""),
)


def compose_address(
    street: ColumnOrName, number: ColumnOrName, suffix: ColumnOrName
) -> Column:
    """Trim each part and join with spaces. Missing parts keep their separator: 'Kerkweg 1 ' has no suffix."""
    return concat_null_as_empty(" ", strip(street), strip(number), strip(suffix))


def compose_raw_address(
    street: ColumnOrName, number: ColumnOrName, suffix: ColumnOrName
) -> Column:
    """Build an address from an uncleaned extract by joining the raw parts and trimming only the result."""
    return strip(concat_null_as_empty(" ", street, number, suffix))


def clean_postcode(postcode: ColumnOrName) -> Column:
    """Trim and uppercase a postcode and remove its spaces, without validating it."""
    return replace(upper(strip(or_empty(postcode))), lit(" "))


def postcode_key(postcode: ColumnOrName) -> Column:
    """Lowercase a postcode and remove its spaces for use in a location key."""
    return replace(lower(or_empty(postcode)), lit(" "))


def is_valid_postcode(cleaned_postcode: ColumnOrName) -> Column:
    """Check whether a cleaned postcode is four digits followed by two letters."""
    return regexp_like(cleaned_postcode, lit(r"^[0-9]{4}[A-Z]{2}\z"))


def geocode_query(
    address: ColumnOrName,
    postcode: ColumnOrName,
    town: ColumnOrName,
    province: ColumnOrName,
    country: str = COUNTRY,
) -> Column:
    """Build the full address string to send to a geocoder."""
    return concat_null_as_empty(", ", address, postcode, town, province, lit(country))


def standardize_address(address: ColumnOrName) -> Column:
    """Standardize an address for matching: 'Velmstr. 3 Nummer 2' becomes 'velmstraat 3 nr 2'.

    Not idempotent: removing punctuation can leave consecutive spaces, so apply it only once.
    """
    text = regex_result = literal_result = lower(or_empty(address))
    for pattern, replacement in STANDARDIZATION_RULES:
        regex_result = regexp_replace(regex_result, pattern, replacement)
    for old, new in _PLAIN_ADDRESS_RULES:
        literal_result = replace(literal_result, lit(old), lit(new))
    use_fast_path = text.rlike(r"^[a-z0-9, ]*+\z") & ~text.contains("  ")
    return trim(when(use_fast_path, literal_result).otherwise(regex_result))


def extract_postcode(standardized_address: ColumnOrName) -> Column:
    """Extract the first token of a standardized address that matches the postcode format, or null if none does."""
    return regexp_substr(
        standardized_address, lit(r"(?<![^ ])[0-9]{4}[a-z]{2}(?![^ ])")
    )


def extract_street(standardized_address: ColumnOrName) -> Column:
    """Extract the text before the first space followed by a digit, or the whole address if there is none."""
    return regexp_replace(standardized_address, r" [0-9].*", "")


def extract_number_part(standardized_address: ColumnOrName) -> Column:
    """Extract the house number and everything after it from a standardized address."""
    return regexp_extract(standardized_address, r" ([0-9].*)", 1)


def extract_house_number(standardized_address: ColumnOrName) -> Column:
    """Extract the digits after the street name as a whole number, or null if there are none."""
    return regexp_extract(standardized_address, r" ([0-9]+)", 1).try_cast(
        "decimal(38, 0)"
    )
