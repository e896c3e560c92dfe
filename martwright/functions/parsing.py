"""Parse source strings into numbers, dates and timestamps. Malformed input returns null instead of raising an error.

Spark's casts accept values that are invalid in an export ('1e3', 'NaN', '2026-1', tab padding), so each cast is guarded
by a regex.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    lower,
    regexp_replace,
    substring,
    substring_index,
    trim,
    when,
)

MONEY = "decimal(12,2)"

# An optional sign and ASCII digits with at most one decimal point, with an absolute value below one billion.
_NUMBER = r"\A *+[+-]?(?=\.?[0-9])0*+[0-9]{0,9}+(?:\.[0-9]*+)? *+\z"

# A price with two decimal places and no sign, currency symbol or padding.
_PLAIN_PRICE = r"\A[0-9]{1,9}+\.[0-9]{2}\z"

# yyyy-MM-dd, then optionally a space or T, HH:mm:ss, fractional seconds, and Z or an offset. Year 0000 is rejected.
_TIME = (
    r"\A *+(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(?:[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]++)?"
    r"(?:Z|[+-](?:(?:0[0-9]|1[0-7]):[0-5][0-9]|18:00))?)? *+\z"
)
_DATE_LENGTH = len("yyyy-MM-dd")
_OFFSET_LENGTH = len("+HH:MM")


def parse_money(text: Column) -> Column:
    """Parse a monetary amount, rounding to cents half away from zero."""
    return when(text.rlike(_NUMBER), text.try_cast(MONEY))


def parse_count(text: Column) -> Column:
    """Parse an integer. Exports write 3 as '3.0', so fractional values are truncated toward zero."""
    integer_part = substring_index(text, ".", 1).try_cast("int")
    return when(text.rlike(_NUMBER), coalesce(integer_part, lit(0)))


def parse_number(text: Column) -> Column:
    """Parse a double. Adding zero normalizes '-0' to 0."""
    return when(text.rlike(_NUMBER), text.try_cast("double") + 0.0)


def repair_price(text: Column) -> Column:
    """Parse a price after stripping everything but digits and dots: '$1,299.00' becomes 1299 and '-5.00' becomes 5."""
    repaired = parse_money(regexp_replace(text, "[^0-9.]", ""))
    # Fast path: nearly all prices are well-formed, and checking them takes half as long as repairing them.
    return when(text.rlike(_PLAIN_PRICE), text.try_cast(MONEY)).otherwise(repaired)


def parse_instant(text: Column) -> Column:
    """Parse a timestamp. A missing time defaults to midnight and a missing offset defaults to UTC."""
    trimmed = trim(text)
    has_zone = trimmed.endswith("Z") | substring(trimmed, -_OFFSET_LENGTH, 1).isin(
        "+", "-"
    )
    suffix = (
        when(length(trimmed) == _DATE_LENGTH, "T00:00:00Z")
        .when(has_zone, "")
        .otherwise("Z")
    )
    return when(text.rlike(_TIME), concat(trimmed, suffix).try_cast("timestamp_ltz"))


def parse_day(text: Column) -> Column:
    """Parse the date part of a string, ignoring any time or offset."""
    return when(
        text.rlike(_TIME), substring(trim(text), 1, _DATE_LENGTH).try_cast("date")
    )


def normalize_code(text: Column) -> Column:
    """Trim surrounding spaces and convert to lowercase."""
    return lower(trim(text))
