"""Tests for key, timestamp and text parsing functions. The malformed inputs are synthetic."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tidestar.functions import stamps
from tidestar.functions.keys import hashed_key, validate_key_types
from tidestar.functions.names import normalize_name_case
from tidestar.functions.parsing import MAX_LENGTH_KEY, TIME_OF_DAY_KEY, parse

TIMESTAMPS = [
    datetime(1, 1, 1, 0, 0, 0, 1),
    datetime(1899, 12, 30, 23, 59, 59, 999_999),
    datetime(2024, 11, 3, 1, 30, 0, 100_000),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 7, 1, 10, 0, 0, 123_999),
    datetime(9999, 12, 31, 23, 59, 59, 999_999),
]


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def test_key_hashes_string_representation_of_id_or_date(frame):
    df = frame("a int, b decimal(38,0), c date", (1, Decimal(1), date(2025, 7, 1)))
    keys = df.select(hashed_key("a"), hashed_key("b"), hashed_key("c")).first()
    assert tuple(keys) == (digest("1"), digest("1"), digest("2025-07-01"))


def test_composite_key_concatenates_hashes_in_order_and_propagates_nulls(frame):
    keys = (
        frame("a bigint, b bigint", (1, -2), (1, None))
        .select(hashed_key("a", "b"))
        .collect()
    )
    assert [key for (key,) in keys] == [digest("1") + digest("-2"), None]


@pytest.mark.parametrize("data_type", ["double", "decimal(9,2)", "timestamp"])
def test_rejects_key_types_without_canonical_string_form(spark, data_type):
    with pytest.raises(TypeError, match="cannot be part of a key"):
        validate_key_types(StructType.fromDDL(f"id {data_type}"), ["id"])


def test_names_that_differ_only_in_case_collide():
    assert normalize_name_case(["SaleID", "x"], upper=True) == ["SALEID", "X"]
    with pytest.raises(ValueError, match="saleid"):
        normalize_name_case(["SaleID", "saleid"])


def test_timestamps_are_truncated_and_formatted_without_time_zone(frame):
    ts_col = F.col("stamp")
    result_df = frame("stamp timestamp_ntz", *zip(TIMESTAMPS)).select(
        stamps.truncate_to_millis(ts_col),
        stamps.truncate_to_seconds(ts_col),
        stamps.truncate_to_hour(ts_col),
        stamps.format_millis(ts_col),
        stamps.format_seconds(ts_col),
        stamps.micros_between(stamps.timestamp_literal(TIMESTAMPS[3]), ts_col),
    )
    assert list(map(tuple, result_df.collect())) == [
        (
            ts.replace(microsecond=ts.microsecond // 1000 * 1000),
            ts.replace(microsecond=0),
            ts.replace(minute=0, second=0, microsecond=0),
            ts.isoformat(" ", "milliseconds"),
            ts.isoformat(" ", "seconds"),
            (ts - TIMESTAMPS[3]) // timedelta(microseconds=1),
        )
        for ts in TIMESTAMPS
    ]


PARSING_CASES = {
    "integer": (
        StructField("v", LongType()),
        {" -12 ": -12, "007": 7, "9223372036854775807": 2**63 - 1},
        ["9223372036854775808", "+1", "1.0", "1e3", "1\n", "\t1", "٣", ""],
    ),
    "decimal": (
        StructField("v", DecimalType(5, 2)),
        {
            "1.005": Decimal("1.01"),
            "-1.005": Decimal("-1.01"),
            "999.994": Decimal("999.99"),
        },
        ["999.995", ".5", "5.", "1e2", "1,5", "NaN"],
    ),
    "float": (
        StructField("v", DoubleType()),
        {"2.5E-2": 0.025, "-3": -3.0, "1e+2": 100.0},
        ["1e999", "NaN", "Infinity", "1d", "0x10"],
    ),
    "bit": (
        StructField("v", BooleanType()),
        {"1": True, "0": False, "tRuE": True, " False": False},
        ["yes", "t", "2", "01"],
    ),
    "date": (
        StructField("v", DateType()),
        {"2024-02-29": date(2024, 2, 29)},
        ["2025-02-29", "2025-8-1", "0000-01-01", "2025-08-01 00:00:00"],
    ),
    "time": (
        StructField("v", StringType(), metadata={TIME_OF_DAY_KEY: True}),
        {"09:15:00": "09:15:00.000000", "23:59:59.9999999": "23:59:59.999999"},
        ["24:00:00", "09:60:00", "9:15:00", "09:15:00.12345678"],
    ),
    "stamp": (
        StructField("v", TimestampNTZType()),
        {"2025-03-09 02:30:00.9999999": datetime(2025, 3, 9, 2, 30, 0, 999_000)},
        [
            "2025-03-09T02:30:00",
            "2025-03-09",
            "2025-03-09 23:59:60",
            "2025-02-30 00:00:00",
        ],
    ),
    "instant": (
        StructField("v", TimestampType()),
        {
            "2025-08-10 11:00:00.1234567 +05:45": datetime(
                2025, 8, 10, 5, 15, 0, 123_456, UTC
            )
        },
        [
            "2025-08-10 11:00:00",
            "2025-08-10 11:00:00 +14:01",
            "2025-08-10 11:00:00+01:00",
        ],
    ),
    "bytes": (
        StructField("v", BinaryType()),
        {"0x0aFF": b"\x0a\xff"},
        ["0x0aF", "0xZZ", "0a"],
    ),
    "sized text": (
        StructField("v", StringType(), metadata={MAX_LENGTH_KEY: 3}),
        {"🙂🙂🙂": "🙂🙂🙂", " a ": " a ", "": ""},
        ["abcd", "abc "],
    ),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("family", PARSING_CASES)
def test_parses_valid_input_and_returns_null_otherwise(frame, configure, family, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    field, valid, invalid = PARSING_CASES[family]
    input_df = frame("text string", *zip([*valid, *invalid, None]))
    parsed = (
        input_df.select("text", parse(F.col("text"), field).alias("value"))
        .toArrow()
        .to_pydict()
    )
    assert dict(zip(parsed["text"], parsed["value"])) == valid | dict.fromkeys(
        [*invalid, None]
    )
