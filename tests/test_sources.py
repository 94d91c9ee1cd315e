"""Tests for column catalogs and file and database sources. Edge-case names are synthetic."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import ITEMS, assert_rows_equal, day, get_physical_plan
from tidestar.functions.parsing import MAX_LENGTH_KEY
from tidestar.sources import csv_files
from tidestar.sources.base import SourceTable
from tidestar.sources.catalog import ColumnCatalog
from tidestar.sources.csv_files import export_csv, read_csv, read_export
from tidestar.sources.files import FileSource

CATALOG_SCHEMA = (
    "table_name string, column_name string, data_type string, character_maximum_length int, "
    "numeric_precision int, numeric_scale int, ordinal_position int"
)
EDGE_CASE_STRINGS = [
    " x ",
    "a,b",
    '"',
    'a\\"b\\',
    "a\r\nb",
    "\r",
    "\n",
    "NULL",
    "#x",
    "é🙂",
    "\0",
    None,
]
ITEM_TABLE = SourceTable("items", "ID")


def test_catalog_maps_source_types_to_spark_types(frame):
    type_families = {
        "bigint": ["int", "BigInt", "smallint", "tinyint"],
        "double": ["FLOAT", "real"],
        "boolean": ["bit"],
        "date": ["date"],
        "timestamp_ntz": ["datetime", "smalldatetime", "datetime2"],
        "timestamp": ["datetimeoffset"],
        "binary": ["varbinary", "binary"],
        "decimal(38,0)": ["decimal", "numeric"],
        "string": [
            "time",
            "varchar",
            "nvarchar",
            "char",
            "nchar",
            "text",
            "ntext",
            "money",
            "xml",
        ],
    }
    expected = {
        name.lower(): spark_type
        for spark_type, names in type_families.items()
        for name in names
    }
    source_types = [name for names in type_families.values() for name in names]
    entries = [
        ("T", name, name, None, None, None, position)
        for position, name in enumerate(source_types, start=1)
    ]
    schema = ColumnCatalog(frame(CATALOG_SCHEMA, *reversed(entries)), ["t"]).schema("T")
    assert [(f.name, f.dataType.simpleString()) for f in schema] == list(
        expected.items()
    )


def test_catalog_preserves_declared_length_precision_and_scale(frame):
    lengths = [-1, 0, 1, 65535, 65536]
    entries = [
        ("t", f"c{position}", "nvarchar", length, None, None, position)
        for position, length in enumerate(lengths)
    ]
    catalog = ColumnCatalog(
        frame(CATALOG_SCHEMA, *entries, ("t", "d", "numeric", None, 9, 4, 9)), ["t"]
    )
    *string_fields, decimal_field = catalog.schema("t")
    assert [field.metadata.get(MAX_LENGTH_KEY) for field in string_fields] == [
        None,
        None,
        1,
        65535,
        None,
    ]
    assert decimal_field.dataType.simpleString() == "decimal(9,4)"
    assert catalog.schema("other").names == []


def test_catalog_rejects_column_names_differing_only_by_case(frame):
    entries = [
        ("t", name, "int", None, None, None, position)
        for position, name in enumerate(["id", "ID"])
    ]
    with pytest.raises(ValueError, match="collide"):
        ColumnCatalog(frame(CATALOG_SCHEMA, *entries), ["t"]).schema("t")


def test_catalog_distinguishes_same_table_name_across_schemas(frame):
    entries = [
        (schema, "Sales", schema, "int", None, None, None, 1)
        for schema in ("dbo", "old")
    ]
    table_names = ["shop.DBO.sales", "[old].[sales]", "other.sales"]
    catalog = ColumnCatalog(
        frame(f"TABLE_SCHEMA string, {CATALOG_SCHEMA}", *entries), table_names
    )
    assert [catalog.schema(name).names for name in table_names] == [
        ["dbo"],
        ["old"],
        [],
    ]
    with pytest.raises(ValueError, match="qualify"):
        catalog.schema("sales")


def test_file_source_pushes_down_watermark_filter(spark, frame, tmp_path):
    microsecond = timedelta(microseconds=1)
    rows = [(n, "x", day(2) + n * microsecond) for n in (-1, 0, 1)]
    frame(ITEMS.upper(), *rows, (9, "x", None)).write.parquet(
        str(tmp_path / "items.parquet")
    )
    delta_df = FileSource(spark, str(tmp_path)).read(ITEM_TABLE, after=day(2))
    assert delta_df.columns == ["id", "name", "last_updated_date"]
    assert "GreaterThan(LAST_UPDATED_DATE,2025-01-02T00:00)" in get_physical_plan(
        delta_df
    )
    assert_rows_equal(delta_df, rows[2:])


def test_csv_export_round_trips_types_and_values(spark, frame, tmp_path):
    schema = "name string, amount decimal(18,2), day date, stamp timestamp_ntz, instant timestamp"
    timestamp = datetime(2025, 3, 9, 2, 30, 0, 123_456)
    values = (
        Decimal("-0.01"),
        date(1899, 12, 30),
        timestamp,
        timestamp.replace(tzinfo=UTC),
    )
    df = frame(schema, *((text, *values) for text in EDGE_CASE_STRINGS), (None,) * 5)
    export_csv(df, str(tmp_path))
    assert read_export(spark, str(tmp_path)).dtypes == df.dtypes
    assert_rows_equal(read_export(spark, str(tmp_path)), df.collect())


def test_csv_export_uses_standard_dialect(frame, tmp_path):
    df = frame("id int, name string", (1, 'a "b", c\\'), (2, ""), (3, None))
    export_csv(df.coalesce(1), str(tmp_path))
    (file,) = tmp_path.glob("*/*.csv")
    assert file.read_text() == 'id,name\n1,"a ""b"", c\\"\n2,\n3,\n'


def test_csv_export_replaces_previous_export_only_on_success(spark, tmp_path):
    export_dir = str(tmp_path)
    unrelated_file = Path(tmp_path, "notes.txt")
    unrelated_file.write_text("not an export")
    export_csv(spark.range(1), export_dir)
    with pytest.raises(Exception, match="broken"):
        export_csv(
            spark.range(1).select(F.raise_error("broken").cast("int")), export_dir
        )
    assert_rows_equal(read_export(spark, export_dir), [(0,)])
    export_csv(spark.range(5, 6), export_dir)
    assert_rows_equal(read_export(spark, export_dir), [(5,)])
    assert_rows_equal(spark.read.csv(f"{export_dir}/current", header=True), [("5",)])
    assert unrelated_file.exists() and not list(tmp_path.glob("_aside/*"))


def test_csv_export_does_not_delete_files_from_other_runs_or_caller(
    spark, tmp_path, monkeypatch
):
    export_csv(spark.range(1), str(tmp_path))
    monkeypatch.setattr(csv_files, "_exported_by_this_run", {})
    export_csv(spark.range(5, 6), str(tmp_path))
    assert_rows_equal(spark.read.csv(f"{tmp_path}/*", header=True), [("5",)])
    assert_rows_equal(spark.read.csv(f"{tmp_path}/_aside/*", header=True), [("0",)])

    Path(tmp_path, "other", "current").mkdir(parents=True)
    with pytest.raises(FileExistsError, match="not an export"):
        export_csv(spark.range(1), f"{tmp_path}/other")


def test_csv_export_round_trips_binary_as_hex(spark, frame, tmp_path):
    rows = [(1, b"\x0a\xff"), (2, b""), (3, None)]
    path = export_csv(frame("id int, `till.mark` binary", *rows), str(tmp_path))
    assert_rows_equal(read_export(spark, str(tmp_path)), rows)
    assert_rows_equal(
        spark.read.csv(path, header=True), [("1", "0x0AFF"), ("2", "0x"), ("3", None)]
    )


def test_read_csv_rejects_header_that_does_not_match_schema(spark, tmp_path):
    Path(tmp_path, "part.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), "a int, b int").collect()
