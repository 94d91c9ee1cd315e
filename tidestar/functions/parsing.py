"""Strict parsing of source values exported as strings.

A plain cast is too permissive: it accepts ``3e9`` as a decimal, ``yes`` as a boolean and
``2025-8-1 junk`` as a date. Each parser first validates against the source's exact format and
returns null for anything else, whether or not the session runs in ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

MAX_LENGTH_KEY = "max_length"
"""Field metadata key for the maximum length of a string column, in code points."""

TIME_OF_DAY_KEY = "time_of_day"
"""Field metadata key marking a string column as a time of day, which Spark can't store natively."""

_INTEGER_PATTERN = r"-?[0-9]+"
_DECIMAL_PATTERN = rf"{_INTEGER_PATTERN}(\.[0-9]+)?"
_FLOAT_PATTERN = rf"{_DECIMAL_PATTERN}([eE][+-]?[0-9]+)?"
_BIT_PATTERN = r"(?i)0|1|true|false"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,7})?"
_OFFSET_PATTERN = r"[+-]((0[0-9]|1[0-3]):[0-5][0-9]|14:00)"
_BYTES_PATTERN = r"0x[0-9a-fA-F]*"


def parse(text: Column, field: StructField) -> Column:
    """Parse a string as the type of ``field``, returning null for missing or invalid values."""
    if _is_plain_text(field):
        max_length = field.metadata.get(MAX_LENGTH_KEY)
        return (
            text if max_length is None else F.when(F.length(text) <= max_length, text)
        )

    text = F.trim(text)
    match field.dataType:
        case IntegralType():
            return _null_unless_matches(text, _INTEGER_PATTERN).try_cast(field.dataType)
        case DecimalType():
            return _null_unless_matches(text, _DECIMAL_PATTERN).try_cast(field.dataType)
        case DoubleType() | FloatType():
            number = _null_unless_matches(text, _FLOAT_PATTERN).try_cast(field.dataType)
            return F.when(F.abs(number) < float("inf"), number)
        case BooleanType():
            return _null_unless_matches(text, _BIT_PATTERN).try_cast(field.dataType)
        case DateType():
            return _null_unless_matches(text, _DATE_PATTERN).try_cast(field.dataType)
        case TimestampNTZType():
            return parse_timestamp(text)
        case TimestampType():
            return _null_unless_matches(
                text, f"{_DATE_PATTERN} {_TIME_PATTERN} {_OFFSET_PATTERN}"
            ).try_cast(field.dataType)
        case StringType():
            fraction = F.rpad(F.substring(text, 10, 6), 6, "0")
            return F.concat(
                F.substring(_null_unless_matches(text, _TIME_PATTERN), 1, 8),
                F.lit("."),
                fraction,
            )
        case BinaryType():
            hex_digits = F.substr(_null_unless_matches(text, _BYTES_PATTERN), F.lit(3))
            return F.when(F.length(text) % 2 == 0, F.unhex(hex_digits))
        case data_type:
            raise TypeError(
                f"{field.name}: text cannot be parsed as {data_type.simpleString()}"
            )


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with up to 7 fractional digits, truncating to milliseconds."""
    timestamp_text = _null_unless_matches(
        F.trim(text), f"{_DATE_PATTERN} {_TIME_PATTERN}"
    )
    return F.substring(timestamp_text, 1, 23).try_cast("timestamp_ntz")


def format_bytes(value: Column) -> Column:
    """Format binary data as a ``0x``-prefixed hex string that round-trips through ``parse``."""
    return F.concat(F.lit("0x"), F.hex(value))


def has_value(text: Column, field: StructField) -> Column:
    """Check whether a value is present. Blanks count as values only in plain string columns."""
    return text.isNotNull() if _is_plain_text(field) else ~is_blank(text)


def is_blank(text: Column) -> Column:
    """Check whether the string is null, empty or all spaces."""
    return text.isNull() | (F.trim(text) == "")


def _is_plain_text(field: StructField) -> bool:
    return (
        isinstance(field.dataType, StringType) and TIME_OF_DAY_KEY not in field.metadata
    )


def _null_unless_matches(text: Column, pattern: str) -> Column:
    # Anchor with \z because $ would also accept a trailing newline.
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), text)
