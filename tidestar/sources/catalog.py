"""Source column metadata and the mapping from source types to warehouse types."""

from collections import defaultdict
from collections.abc import Iterable
from itertools import takewhile
from operator import eq

from pyspark.sql import DataFrame, Row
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

from tidestar.functions.names import normalize_name_case, split_qualified_name
from tidestar.functions.parsing import MAX_LENGTH_KEY, TIME_OF_DAY_KEY

# Source type names, keyed by warehouse type. Unrecognized source types fall back to string.
_PLAIN_TYPES = {
    LongType(): ("tinyint", "smallint", "int", "bigint"),
    DoubleType(): ("real", "float"),
    BooleanType(): ("bit",),
    DateType(): ("date",),
    TimestampNTZType(): ("smalldatetime", "datetime", "datetime2"),
    TimestampType(): ("datetimeoffset",),
    BinaryType(): ("binary", "varbinary"),
}
_DECIMAL_TYPES = ("decimal", "numeric")
_BOUNDED_TEXT_TYPES = ("char", "nchar", "varchar", "nvarchar")
_MAX_ENFORCED_TEXT_LENGTH = 65535
_MAX_DECIMAL_PRECISION = 38
_QUALIFIERS = ("table_schema", "table_catalog")


class ColumnCatalog:
    """Column metadata for the given source tables. Names are matched case-insensitively.

    ``catalog_df`` follows the standard ``INFORMATION_SCHEMA.COLUMNS`` layout. One row per column
    of the requested tables is collected to the driver. Names may be qualified by schema and
    database; these are matched only if ``catalog_df`` has ``table_schema`` and ``table_catalog``.
    """

    def __init__(self, catalog_df: DataFrame, tables: Iterable[str]):
        available_columns = normalize_name_case(catalog_df.columns)
        qualifiers = [
            F.lower(name)
            for name in takewhile(available_columns.__contains__, _QUALIFIERS)
        ]
        columns_df = catalog_df.select(
            F.array(*qualifiers).cast("array<string>").alias("place"),
            F.lower("table_name").alias("table"),
            F.col("column_name").alias("name"),
            F.lower("data_type").alias("source_type"),
            F.col("character_maximum_length").cast("bigint").alias("length"),
            F.col("numeric_precision").cast("int").alias("precision"),
            F.col("numeric_scale").cast("int").alias("scale"),
            F.col("ordinal_position").alias("position"),
        ).filter(
            F.col("table").isin(
                [split_qualified_name(table.lower())[-1] for table in tables]
            )
        )
        self._columns: dict[str, list[Row]] = defaultdict(list)
        for column in sorted(
            columns_df.collect(), key=lambda row: (row.position, row.name.lower())
        ):
            self._columns[column.table].append(column)

    def schema(self, table: str) -> StructType:
        """Return the table's schema in column order, with lowercase names and warehouse types.

        The schema is empty if the table is not in the catalog.
        """
        name, *qualifiers = reversed(split_qualified_name(table.lower()))
        columns = [
            column
            for column in self._columns.get(name, [])
            if all(map(eq, column.place, qualifiers))
        ]
        if len({tuple(column.place) for column in columns}) > 1:
            raise ValueError(
                f"the catalog has several tables {table}; qualify the name"
            )
        names = normalize_name_case([column.name for column in columns])
        return StructType(
            [_to_struct_field(name, column) for name, column in zip(names, columns)]
        )


def _to_struct_field(name: str, column: Row) -> StructField:
    for data_type, source_types in _PLAIN_TYPES.items():
        if column.source_type in source_types:
            return StructField(name, data_type)
    if column.source_type in _DECIMAL_TYPES:
        precision = column.precision or _MAX_DECIMAL_PRECISION
        return StructField(name, DecimalType(precision, column.scale or 0))
    if column.source_type == "time":
        return StructField(name, StringType(), metadata={TIME_OF_DAY_KEY: True})
    is_bounded_text = column.source_type in _BOUNDED_TEXT_TYPES
    if is_bounded_text and 1 <= (column.length or 0) <= _MAX_ENFORCED_TEXT_LENGTH:
        return StructField(name, StringType(), metadata={MAX_LENGTH_KEY: column.length})
    return StructField(name, StringType())
