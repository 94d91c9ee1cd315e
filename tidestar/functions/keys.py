"""Hash-based surrogate keys.

A key depends only on its source ID, so fact rows derive their dimension keys without a join. The
expressions are SQL strings because persistent views and DataFrames must share one definition.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructType,
)

from tidestar.functions.names import quoted
from tidestar.functions.nulls import all_not_null


def hashed_key_sql(*columns: str) -> str:
    """Return SQL concatenating each column's hex SHA-256 in order; null if any column is null."""
    return " || ".join(
        f"sha2(CAST({quoted(column)} AS STRING), 256)" for column in columns
    )


def hashed_key(*columns: str) -> Column:
    """Build a single-column or composite surrogate key, with 64 characters per column."""
    return F.expr(hashed_key_sql(*columns))


def natural_key(*columns: str) -> Column:
    """Build a compact, unhashed key with the same equality and null semantics as ``hashed_key``."""
    key_cols = [F.col(quoted(column)) for column in columns]
    return (
        key_cols[0]
        if len(key_cols) == 1
        else F.when(all_not_null(*columns), F.struct(*key_cols))
    )


def validate_key_types(schema: StructType, columns: Iterable[str]) -> None:
    """Reject key types without a canonical string form: ``1.0`` and ``1`` hash differently."""
    for column in columns:
        match schema[column].dataType:
            case IntegralType() | DecimalType(scale=0) | StringType() | DateType():
                continue
            case data_type:
                raise TypeError(
                    f"{column} is {data_type.simpleString()} and cannot be part of a key"
                )
