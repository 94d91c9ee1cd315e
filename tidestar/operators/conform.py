"""Conform incoming data to the warehouse's column names, types and precision."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    NullType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tidestar.functions.names import normalize_name_case, quoted
from tidestar.functions.parsing import (
    MAX_LENGTH_KEY,
    TIME_OF_DAY_KEY,
    format_bytes,
    has_value,
    parse,
)
from tidestar.functions.stamps import truncate_to_millis

INVALID_COLUMNS = "invalid_columns"


def fold_column_names(df: DataFrame, *, upper: bool = False) -> DataFrame:
    """Normalise the case of all column names. Raises ``ValueError`` if two collide."""
    names = normalize_name_case(df.columns, upper=upper)
    return df if names == df.columns else df.toDF(*names)


def timestamp_columns(df: DataFrame) -> list[str]:
    """Return the names of the timestamp columns, with or without a time zone."""
    timestamp_types = (TimestampNTZType, TimestampType)
    return [
        field.name for field in df.schema if isinstance(field.dataType, timestamp_types)
    ]


def truncate_timestamps(df: DataFrame) -> DataFrame:
    """Truncate all timestamp columns to milliseconds."""
    names = timestamp_columns(df)
    return df.withColumns(
        {name: truncate_to_millis(F.col(quoted(name))) for name in names}
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Rename and cast the existing columns to match ``schema``; missing ones are not added.

    To prevent silent data loss, a column that is not in the schema raises an error, as does any
    lossy conversion: text that ``parse`` rejects or that is too long, a number that would be
    rounded, or a timestamp that would lose its time when cast to a date. A time of day that arrives
    as a timestamp, as it does over JDBC, is formatted as ``HH:mm:ss.SSSSSS``.
    """
    target_fields = {field.name.lower(): field for field in schema}
    unknown_columns = [
        name for name in normalize_name_case(df.columns) if name not in target_fields
    ]
    if unknown_columns:
        raise ValueError(f"the target has no columns {unknown_columns}")
    field_pairs = [(field, target_fields[field.name.lower()]) for field in df.schema]
    if all(_is_conformed(source, target) for source, target in field_pairs):
        return df
    return df.select(
        *(_conform_column(source, target) for source, target in field_pairs)
    )


def parse_text_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Parse the text columns listed in ``schema`` into its types; other columns pass through.

    Invalid values become null, and each row's ``invalid_columns`` array lists the affected columns.
    """
    df = fold_column_names(df)
    fields = [field for field in schema if field.name in df.columns]
    raw_values = F.struct(*(quoted(field.name) for field in fields))
    parsed_values = {
        field.name: parse(F.col(quoted(field.name)), field) for field in fields
    }
    parsed_df = df.withColumns({"_texts": raw_values, **parsed_values})

    def name_if_invalid(field: StructField) -> Column:
        is_present = has_value(F.col("_texts")[field.name], field)
        return F.when(is_present & F.col(quoted(field.name)).isNull(), field.name)

    invalid_names = F.array_compact(
        F.array(*map(name_if_invalid, fields)).cast("array<string>")
    )
    return parsed_df.withColumn(INVALID_COLUMNS, invalid_names).drop("_texts")


def _is_conformed(source: StructField, target: StructField) -> bool:
    has_constraints = (
        MAX_LENGTH_KEY in target.metadata or TIME_OF_DAY_KEY in target.metadata
    )
    return source.simpleString() == target.simpleString() and not has_constraints


def _conform_column(source: StructField, target: StructField) -> Column:
    column = F.col(quoted(source.name))
    if _is_conformed(source, target):
        return column
    if StringType() in (source.dataType, target.dataType):
        text = _cast_to_string(column, source.dataType, target)
        value = _parse_lossless(text, target)
        is_present = has_value(text, target)
    else:
        value = _cast_lossless(column, source.dataType, target.dataType)
        is_present = column.isNotNull()
    cast_error = F.raise_error(
        f"a value does not fit the column {target.simpleString()}"
    )
    return F.coalesce(value, F.when(is_present, cast_error)).alias(target.name)


def _cast_to_string(
    column: Column, source_type: DataType, target: StructField
) -> Column:
    match source_type:
        case TimestampNTZType() | TimestampType() if TIME_OF_DAY_KEY in target.metadata:
            return F.substring_index(column.cast("string"), " ", -1)
        case BinaryType():
            return format_bytes(column)
        case _:
            return column.cast("string")


def _parse_lossless(text: Column, target: StructField) -> Column:
    """Like ``parse``, but without rounding decimals or truncating timestamps to milliseconds."""
    value = parse(text, target)
    match target.dataType:
        case DecimalType(scale=scale):
            return F.when(~text.rlike(rf"\.[0-9]{{{scale}}}0*[1-9]"), value)
        case TimestampNTZType():
            return F.when(value.isNotNull(), text.try_cast(target.dataType))
        case _:
            return value


def _cast_lossless(
    column: Column, source_type: DataType, target_type: DataType
) -> Column:
    """Cast to ``target_type``. For exact types, values that do not round-trip become null."""
    value = column.try_cast(target_type)
    is_exact = isinstance(
        target_type, IntegralType | DecimalType | BooleanType | DateType
    )
    if not is_exact or source_type == NullType():
        return value
    return F.when(value.try_cast(source_type) == column, value)
