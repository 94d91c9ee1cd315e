"""Generate a small set of source extracts dominated by edge cases. All rows are synthetic.

Only primary keys and change ids are guaranteed valid. One customer and one sale are hot keys,
timestamps include ties and DST transitions, and the text extract is deliberately malformed.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAMES = [
    None,
    "",
    " ",
    "NULL",
    "unknown",
    " N/A",
    "Ada Byrne",
    "ada\tbyrne ",
    "ADA\xa0 BYRNE",
    "Zoë",
    "ZOË",
    "Zoë",
    'a "b", c',
    "back\\slash\\",
    "two\r\nlines",
    "#tag",
    "🙂" * 700,
    *(f"Name {number}" for number in range(60)),
]
OLD_TIMESTAMPS = [
    None,
    datetime(1753, 1, 1),
    datetime(1900, 1, 1),
    datetime(1969, 12, 31, 23, 59, 59, 999_999),
    datetime(2024, 11, 3, 1, 30),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 6, 29),
    datetime(2025, 6, 30, 12, 0, 0, 123_000),
    datetime(2025, 6, 30, 12, 0, 0, 123_456),
]
NEW_TIMESTAMPS = [
    datetime(2025, 6, 30, 12, 0, 0, 123_999),
    datetime(2025, 7, 10),
    datetime(2025, 7, 31, 0, 0, 1),
    datetime(2025, 8, 1),
    datetime(2025, 8, 14, 22),
    datetime(2025, 8, 20, 1, 2, 3, 400_500),
]
COMMIT_TIMESTAMPS = [
    datetime(2025, 3, 9, 2, 15),
    datetime(2025, 8, 1),
    datetime(2025, 8, 14, 23),
]
DAYS = [
    None,
    date(2024, 2, 29),
    date(2024, 12, 30),
    date(2025, 3, 9),
    date(2025, 3, 31),
]
DAYS += [date(2025, 4, 1), date(2025, 5, 31), date(2025, 6, 1), date(2025, 7, 15)]
AMOUNTS = [
    None,
    "0.00",
    "-5.00",
    "9999999999999999.99",
    "1000.00",
    *["10.00", "10.01"] * 6,
]
EXTREME_IDS = [-(2**63), 2**63 - 1, -1]

# Source type, declared length and sample raw values for each column of the text extract.
TEXT_COLUMN_SPECS = {
    "saleid": (
        "bigint",
        None,
        [*map(str, range(115, 150)), " 7 ", "007", "+7", "7.0", "7\n"],
    ),
    "customerid": (
        "bigint",
        None,
        [*"12345678", "9223372036854775807", "9223372036854775808"],
    ),
    "productid": ("INT", None, [*"12345678", "-0", "٣"]),
    "regionid": ("smallint", None, [*"12345678", "1,000"]),
    "saleamount": (
        "Decimal",
        None,
        [*"12345", "1.005", "-1.005", "9999999999999999.995", ".5"],
    ),
    "saledate": (
        "date",
        None,
        [*["2024-02-29"] * 9, "2025-02-29", "2025-8-1", "0000-01-01"],
    ),
    "last_updated_date": (
        "datetime2",
        None,
        [
            *[
                "2025-03-09 02:30:00",
                "2025-08-01 10:00:00.9999999",
                " 2025-08-01 10:00:00.999",
            ]
            * 4,
            "2025-08-01 24:00:00",
            "2025-08-01 10:00:60",
            "2025-08-01 10:00:00.12345678",
        ],
    ),
    "quantity": ("tinyint", None, ["255", "256", "two"]),
    "discountrate": (
        "float",
        None,
        ["2.5E-2", "1e+3", "1e999", "NaN", "Infinity", "1d", "5."],
    ),
    "isgift": ("bit", None, ["0", "1", "TRUE", " false", "yes", "t", "2"]),
    "saletime": (
        "time",
        None,
        ["00:00:00", "23:59:59.9999999", "09:15:00.5", "24:00:00", "9:15"],
    ),
    "paidat": (
        "datetimeoffset",
        None,
        [
            "2025-03-09 02:30:00.1234567 +05:45",
            "2025-08-10 11:00:00 -14:00",
            "2025-08-10 11:00:00 +14:01",
            "2025-08-10 11:00:00",
            "2025-02-30 11:00:00 +00:00",
        ],
    ),
    "receiptcode": ("nvarchar", 12, ["🙂" * 12, "x" * 13, " padded "]),
    "tillmark": ("varbinary", 4, ["0x0aFF", "0x0A1", "0xZZ", "0A1B"]),
    "freight": ("money", None, ["4.9000", " $5 "]),
    "notes": ("nvarchar", -1, ['a "b",\nc', "n" * 70_000]),
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "nvarchar": pa.string(),
    "decimal": pa.decimal128(18, 2),
    "date": pa.date32(),
    "datetime2": pa.timestamp("us"),
}
_TIMESTAMP_COLUMN_TYPES = {"last_updated_date": "datetime2"}
_SALE_COLUMN_TYPES = dict.fromkeys(
    ("saleid", "customerid", "productid", "regionid"), "bigint"
)
_SALE_COLUMN_TYPES |= {
    "saleamount": "decimal",
    "saledate": "date",
} | _TIMESTAMP_COLUMN_TYPES


def write(folder: Path, size: int, seed: int = 5) -> str:
    """Write all tables, with about ``size`` sales, and return the folder."""
    builder = _ExtractBuilder(folder, random.Random(seed))
    extreme_ids = EXTREME_IDS if size else []
    sale_ids = [*range(size), *extreme_ids]
    customer_ids = [*range(size // 4), *extreme_ids]

    builder.snapshots("sales", _SALE_COLUMN_TYPES, sale_ids, added="saleschannel")
    builder.snapshots(
        "customer",
        _dimension_column_types("customer"),
        customer_ids,
        "legacycode",
        "loyaltytier",
    )
    builder.snapshots(
        "product", _dimension_column_types("product"), list(range(size // 15))
    )
    regions = [
        builder.row(_dimension_column_types("region"), region_id, OLD_TIMESTAMPS)
        for region_id in range(size // 30)
    ]
    builder.save("region_snap", _dimension_column_types("region"), regions, listed=True)
    builder.feed("sales_feed", _SALE_COLUMN_TYPES, size, range(size - 20, size + 20))
    builder.feed(
        "customer_feed", _dimension_column_types("customer"), size // 2, range(40)
    )
    builder.text_extract(size)
    builder.control_table(size)
    builder.column_catalog()
    return str(folder)


def _dimension_column_types(entity: str) -> dict[str, str]:
    return {
        f"{entity}id": "bigint",
        f"{entity}name": "nvarchar",
    } | _TIMESTAMP_COLUMN_TYPES


class _ExtractBuilder:
    def __init__(self, folder: Path, rng: random.Random):
        self.folder = folder
        self.chance = rng
        self.listed = []

    def row(self, columns: dict, row_id: int | None, timestamps: list) -> dict:
        value_pools = {
            "customerid": [None, *range(44), *[1] * 22, *[39] * 4],
            "productid": [None, *range(10), *[2] * 10],
            "regionid": [None, *range(5)],
            "saleamount": [amount and Decimal(amount) for amount in AMOUNTS],
            "saledate": DAYS,
            "last_updated_date": timestamps,
        }
        row = {
            name: self.chance.choice(value_pools.get(name, NAMES)) for name in columns
        }
        return row | {next(iter(columns)): row_id}

    def snapshots(
        self, table: str, columns: dict, ids: list, dropped="", added=""
    ) -> None:
        old_columns = columns | ({dropped: "nvarchar"} if dropped else {})
        new_columns = columns | ({added: "nvarchar"} if added else {})
        primary_key = next(iter(columns))
        old_rows, new_rows = [], []
        for row_id in ids:
            old_row = self.row(old_columns, row_id, OLD_TIMESTAMPS)
            new_row = self.row(
                new_columns, row_id, OLD_TIMESTAMPS[-4:] + NEW_TIMESTAMPS + [None]
            )
            changed_columns = self.chance.sample(list(columns), 2) + [
                "last_updated_date"
            ]
            change_type = self.chance.choice(
                ["kept", "changed", "changed", "inserted", "deleted", "copy"]
            )
            if change_type in ("kept", "changed", "deleted"):
                old_rows.append(old_row)
            if change_type == "kept":
                new_rows.append(new_row | old_row)
            elif change_type == "changed":
                new_rows.append(
                    new_row
                    | old_row
                    | {name: new_row[name] for name in changed_columns}
                )
            elif change_type != "deleted":
                new_rows.append(
                    new_rows[-1] | {primary_key: row_id}
                    if change_type == "copy" and new_rows
                    else new_row
                )
        self.save(f"{table}_snap1", old_columns, old_rows, listed=True)
        self.save(f"{table}_snap2", new_columns, new_rows, listed=True)

    def feed(self, table: str, columns: dict, size: int, ids: range) -> None:
        changes = []
        for change_id in range(size):
            row_id = self.chance.choice([None, None, *ids, *[ids[1]] * 20])
            committed_at = self.chance.choice(COMMIT_TIMESTAMPS) + timedelta(
                minutes=30 * self.chance.randrange(5)
            )
            change = self.row(columns, row_id, OLD_TIMESTAMPS + NEW_TIMESTAMPS)
            change |= {"change_id": change_id, "committed_at": committed_at}
            changes += [change] * self.chance.choice([1, 1, 1, 3])
        self.save(
            table,
            {"change_id": "bigint"} | columns | {"committed_at": "datetime2"},
            changes,
        )

    def text_extract(self, size: int) -> None:
        lines = [
            {
                name: self.chance.choice([*values, None, " "])
                for name, (_, _, values) in TEXT_COLUMN_SPECS.items()
            }
            | {"line_no": line_no}
            for line_no in range(3 * size)
        ]
        self.save(
            "sales_extract",
            {"line_no": "bigint"} | dict.fromkeys(TEXT_COLUMN_SPECS, "nvarchar"),
            lines,
        )
        for position, (name, (source_type, length, _)) in enumerate(
            TEXT_COLUMN_SPECS.items(), start=1
        ):
            self.listed.append(
                ("sales_extract", name.title(), source_type, length, 18, 2, position)
            )

    def control_table(self, size: int) -> None:
        columns = (
            {"table_name": "nvarchar"}
            | _TIMESTAMP_COLUMN_TYPES
            | {"load_date": "datetime2"}
        )
        entries = [
            ("SALES", datetime(2025, 3, 9, 2, 30), None),
            ("SALES ", datetime(2030, 1, 1), None),
            ("CUSTOMER", None, datetime(2025, 1, 1)),
            ("REGION", datetime(2030, 1, 1), datetime(2025, 1, 1)),
            ("product", datetime(2030, 1, 1), None),
        ]
        self.save(
            "etl_batch_control",
            columns,
            [dict(zip(columns, row)) for row in entries[:size]],
        )

    def column_catalog(self) -> None:
        columns = dict.fromkeys(("table_name", "column_name", "data_type"), "nvarchar")
        size_columns = (
            "character_maximum_length",
            "numeric_precision",
            "numeric_scale",
        )
        columns |= dict.fromkeys((*size_columns, "ordinal_position"), "int")
        self.save(
            "column_catalog", columns, [dict(zip(columns, row)) for row in self.listed]
        )

    def save(
        self, table: str, columns: dict, rows: list[dict], *, listed: bool = False
    ) -> None:
        schema = pa.schema(
            {name: _ARROW_TYPES[source_type] for name, source_type in columns.items()}
        )
        shuffled = self.chance.sample(rows, len(rows))
        pq.write_table(
            pa.Table.from_pylist(shuffled, schema), self.folder / f"{table}.parquet"
        )
        if listed:
            for position, (name, source_type) in enumerate(columns.items(), start=1):
                self.listed.append(
                    (table, name.upper(), source_type, -1, 18, 2, position)
                )
