"""Parse raw strings into typed values. Malformed input becomes null.

Spark's casts accept padding, exponents, ``NaN`` and partial dates, so each function validates the format first.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType

from tallyward.schemas import TIMESTAMP_NTZ

INTEGER_PATTERN = r"[+-]?[0-9]+"
NUMBER_PATTERN = r"[+-]?[0-9]+(?:[.][0-9]+)?"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"

ASCII_WHITESPACE = " \t\n\x0b\f\r"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches ``pattern``. Unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def get_number_pattern(data_type: NumericType) -> str:
    """Return the regex that a value of ``data_type`` must match."""
    return INTEGER_PATTERN if isinstance(data_type, IntegralType) else NUMBER_PATTERN


def to_number(text: Column, data_type: NumericType) -> Column:
    """Parse a plain numeric string as ``data_type``, returning null on overflow. Decimals use HALF_UP rounding."""
    return F.when(
        is_full_match(text, get_number_pattern(data_type)), text.try_cast(data_type)
    )


def to_timestamp(
    text: Column, *, allow_date: bool = False, strict: bool = False
) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` string as a timestamp without a time zone.

    ``allow_date`` parses a date-only string as midnight. ``strict`` fails the job on invalid non-null input.
    """
    pattern = (
        f"{DATE_PATTERN}(?: {TIME_PATTERN})?"
        if allow_date
        else f"{DATE_PATTERN} {TIME_PATTERN}"
    )
    parsed = F.when(is_full_match(text, pattern), text.try_cast(TIMESTAMP_NTZ))
    if not strict:
        return parsed
    parse_error = F.raise_error(F.concat(F.lit("not a timestamp: "), text))
    return F.when(text.isNotNull(), F.coalesce(parsed, parse_error))


def extract_field(line: Column, key: str) -> Column:
    """Extract the trimmed value of the first ``key=`` field in a line, or null if it is missing or empty.

    A value ends at the next ``name=`` preceded by whitespace, so it may contain spaces and ``=``.
    """
    if not re.fullmatch(r"\w+", key, re.ASCII):
        raise ValueError(
            f"a field name has only ASCII letters, digits and underscores, unlike {key!r}"
        )
    value = F.regexp_extract(
        line, rf"{key}=(?<!\S{key}=)(\S*+(?:\s++(?!\w++=)\S++)*+)", 1
    )
    return F.nullif(F.btrim(value, F.lit(ASCII_WHITESPACE)), F.lit(""))
