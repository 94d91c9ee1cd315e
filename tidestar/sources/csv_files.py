"""Read and write RFC 4180 CSV files for interoperability with other tools.

Spark's defaults trim values, escape with backslashes and drop microseconds. With these options,
strings, numbers, dates and timestamps round-trip, except that empty strings are read back as null.
Binary values are written as ``0x``-prefixed hex. Writes use LF line endings; reads also accept CRLF.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from tidestar.functions.names import quoted
from tidestar.functions.parsing import format_bytes
from tidestar.operators.conform import conform_to_schema
from tidestar.tables.folders import Folder, OwnedFolder

MALFORMED = "malformed_record"
CURRENT_EXPORT = "current"

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# Multiline CSV files are not splittable (one task reads each file), so cap their size.
_ROWS_PER_FILE = 2_000_000
_SCHEMA_FILE = "_schema.txt"
_ID_FILE = "_id.txt"
_STAGING_DIR = "_aside"

_exported_by_this_run: dict[str, OwnedFolder] = {}


def write_csv(rows: DataFrame, path: str) -> None:
    """Write the rows to a new folder of CSV files, each with a header."""
    binary_columns = [
        field.name for field in rows.schema if field.dataType == BinaryType()
    ]
    rows = rows.withColumns(
        {name: format_bytes(F.col(quoted(name))) for name in binary_columns}
    )
    rows.write.options(
        **_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=_ROWS_PER_FILE
    ).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    *,
    keep_malformed: bool = False,
) -> DataFrame:
    """Read CSV files, failing on any header or record that doesn't match the schema.

    With ``keep_malformed``, malformed records are parsed permissively and their raw text is stored
    in an additional ``malformed_record`` column.
    """
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else StructType([*schema])
    )
    options = {
        **_CSV_OPTIONS,
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    if keep_malformed:
        options |= {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": MALFORMED}
        schema.add(MALFORMED, "string")
    csv_fields = [
        (
            StructField(field.name, StringType())
            if field.dataType == BinaryType()
            else field
        )
        for field in schema
    ]
    return conform_to_schema(
        spark.read.options(**options).schema(StructType(csv_fields)).csv(path), schema
    )


def export_csv(rows: DataFrame, folder: str) -> str:
    """Export a table to ``folder/current``, replacing the previous export, and return that path.

    Files are written to a staging directory and renamed into place, so a failed export leaves the
    previous one readable. The previous export is then deleted only if this run created it;
    otherwise it is retained under ``folder/_aside``. Nothing else in the folder is modified.
    """
    export_root = Folder(rows.sparkSession, folder)
    has_previous = export_root.has(CURRENT_EXPORT)
    if has_previous and not export_root.has(f"{CURRENT_EXPORT}/{_ID_FILE}"):
        raise FileExistsError(f"{export_root.path}/{CURRENT_EXPORT} is not an export")

    staged_export = OwnedFolder(
        rows.sparkSession, f"{export_root.path}/{_STAGING_DIR}", "export"
    )
    with staged_export:
        write_csv(rows, staged_export.path)
        staged_export.create_text(_SCHEMA_FILE, rows.schema.toNullable().toDDL())
        staged_export.create_text(_ID_FILE, staged_export.path)
        owned_previous_export = None
        if has_previous:
            previous_id = export_root.read_text(f"{CURRENT_EXPORT}/{_ID_FILE}")
            owned_previous_export = _exported_by_this_run.pop(previous_id, None)
            backup_name = (
                owned_previous_export.name
                if owned_previous_export
                else f"superseded-{uuid4().hex}"
            )
            export_root.rename(CURRENT_EXPORT, f"{_STAGING_DIR}/{backup_name}")
        export_root.rename(f"{_STAGING_DIR}/{staged_export.name}", CURRENT_EXPORT)
    _exported_by_this_run[staged_export.path] = staged_export
    if owned_previous_export:
        owned_previous_export.remove()
    return f"{export_root.path}/{CURRENT_EXPORT}"


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read the folder's current export using its saved schema."""
    export = Folder(spark, f"{folder}/{CURRENT_EXPORT}")
    if not export.has(_SCHEMA_FILE):
        raise FileNotFoundError(f"there is no complete export in {folder}")
    return read_csv(spark, export.path, export.read_text(_SCHEMA_FILE))
