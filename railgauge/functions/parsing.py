"""Parse strings into numbers and dates. Every parser returns null for invalid input instead of raising.

Spark's casts are lenient (they accept ``12d``, ``NaN`` and ``2024-1``), so input is validated with a regex first.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    length,
    lit,
    lower,
    make_date,
    octet_length,
    regexp_extract,
    regexp_replace,
    translate,
    when,
)

from railgauge.functions.arithmetic import AMOUNT_TYPE, is_finite
from railgauge.functions.dates import MONTH_NAMES

THAI_DIGITS = "๐๑๒๓๔๕๖๗๘๙"
ASCII_DIGITS = "0123456789"
BUDDHIST_ERA_OFFSET = 543

COMMAS_AND_SPACES = "[, ]"
COMMAS_AND_WHITESPACE = r"(?U)[,\s]"

_NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_DECIMAL_PATTERN = r"[+-]?[0-9]++(?:\.[0-9]++)?"
_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_DATE_PATTERN = _YEAR_PATTERN + "-[0-9]{2}-[0-9]{2}"


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return when(text.rlike(rf"\A(?:{pattern})\z"), text)


def strip_white_space(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace, including non-breaking spaces."""
    return regexp_replace(text, r"(?U)\A\s+|(?<!\s)\s++\z", "")


def normalize_digits(text: Column | str, separators: str = COMMAS_AND_SPACES) -> Column:
    """Remove separators from a numeric string and convert Thai digits to ASCII."""
    stripped = regexp_replace(text, separators, "")
    is_ascii = length(stripped) == octet_length(stripped)
    return when(is_ascii, stripped).otherwise(
        translate(stripped, THAI_DIGITS, ASCII_DIGITS)
    )


def parse_number(digits: Column) -> Column:
    """Parse the output of :func:`normalize_digits` as a finite double."""
    value = _null_unless_matches(digits, _NUMBER_PATTERN).try_cast("double")
    return when(is_finite(value), value)


def parse_amount(digits: Column) -> Column:
    """Parse a non-zero number as ``AMOUNT_TYPE``, rounding directly from the string rather than via a double."""
    return when(parse_number(digits) != 0, digits.try_cast(AMOUNT_TYPE))


def parse_year(text: Column) -> Column:
    """Extract the first year in 2010-2029, falling back to a Buddhist-era year in 2550-2579 converted to CE."""
    common_era_year = regexp_extract(text, "20[12][0-9]", 0).try_cast("int")
    buddhist_era_year = regexp_extract(text, "25[5-7][0-9]", 0).try_cast("int")
    return coalesce(common_era_year, buddhist_era_year - BUDDHIST_ERA_OFFSET)


def parse_period(text: Column) -> Column:
    """Parse ``2024-03-15`` as a date, and ``2024-03`` or ``March 2024`` as the first day of the month."""
    month_year_pattern = rf"\A([A-Za-z]+) ({_YEAR_PATTERN})\z"
    month_names = lit([name.lower() for name in MONTH_NAMES])
    month = array_position(
        month_names, lower(regexp_extract(text, month_year_pattern, 1))
    )
    return coalesce(
        parse_strict_date(text),
        parse_strict_date(concat(text, lit("-01"))),
        when(
            month > 0,
            make_date(
                regexp_extract(text, month_year_pattern, 2).try_cast("int"),
                month,
                lit(1),
            ),
        ),
    )


def parse_strict_date(text: Column) -> Column:
    """Parse a valid date in ``yyyy-MM-dd`` format."""
    return _null_unless_matches(text, _DATE_PATTERN).try_cast("date")


def parse_strict_timestamp(text: Column) -> Column:
    """Parse a valid local timestamp in ``yyyy-MM-dd HH:mm:ss`` format."""
    return _null_unless_matches(
        text, _DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}"
    ).try_cast("timestamp_ntz")


def parse_strict_amount(text: Column) -> Column:
    """Parse an amount consisting only of ASCII digits with an optional sign and decimal point."""
    return _null_unless_matches(text, _DECIMAL_PATTERN).try_cast(AMOUNT_TYPE)
