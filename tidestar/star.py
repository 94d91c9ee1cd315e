"""Star schema definition for the sales warehouse: source tables, staging views, marts and checks."""

from dataclasses import dataclass, replace

from tidestar.functions.stamps import TIMESTAMP_COLUMN
from tidestar.plans.marts import Mart
from tidestar.plans.staging import StagingModel
from tidestar.quality.checks import NOT_NULL, UNIQUE, Check
from tidestar.sources.base import SourceTable
from tidestar.tables import by_id_block, by_month


@dataclass(frozen=True)
class Dimension:
    """A dimension of the sales fact. Table and column names are derived from ``entity``."""

    entity: str

    @property
    def raw_id(self) -> str:
        return f"{self.entity}id"

    @property
    def id(self) -> str:
        return f"{self.entity}_id"

    @property
    def key(self) -> str:
        return f"{self.entity}_key"

    @property
    def label(self) -> str:
        return f"{self.entity}_name"

    @property
    def source(self) -> SourceTable:
        return SourceTable(self.entity, self.raw_id, by_id_block(self.raw_id))

    @property
    def staging(self) -> StagingModel:
        columns = {
            self.id: self.raw_id,
            self.label: f"{self.entity}name",
            TIMESTAMP_COLUMN: TIMESTAMP_COLUMN,
        }
        return StagingModel(
            f"stg_{self.entity}", self.entity, columns, {self.key: (self.id,)}
        )

    @property
    def mart(self) -> Mart:
        columns = (self.key, self.id, self.label, TIMESTAMP_COLUMN)
        partitioning = by_id_block(self.id, fixed_by=(self.key,))
        return Mart(f"dim_{self.entity}", self.staging, columns, self.key, partitioning)


CUSTOMER = Dimension("customer")
PRODUCT = Dimension("product")
REGION = Dimension("region")
DIMENSIONS = (CUSTOMER, PRODUCT, REGION)

SALES = SourceTable("sales", "saleid", by_id_block("saleid"))

SALE_VALUE_COLUMNS = ("customerid", "productid", "regionid", "saleamount", "saledate")
"""Raw columns holding a sale's business attributes, excluding its update timestamp."""

STG_SALES = StagingModel(
    name="stg_sales",
    raw_table=SALES.name,
    columns={
        "sale_id": "saleid",
        "customer_id": "customerid",
        "product_id": "productid",
        "region_id": "regionid",
        "sale_amount": "saleamount",
        "sale_date": "saledate",
        TIMESTAMP_COLUMN: TIMESTAMP_COLUMN,
    },
    keys={
        "fact_sales_key": (
            "sale_id",
            "customer_id",
            "product_id",
            "region_id",
            "sale_date",
        ),
        "sale_key": ("sale_id",),
        "customer_key": ("customer_id",),
        "product_key": ("product_id",),
        "region_key": ("region_id",),
        "sale_date_key": ("sale_date",),
    },
)

FCT_SALES = Mart(
    name="fct_sales",
    staging=STG_SALES,
    columns=(*STG_SALES.keys, "sale_date", "sale_amount", TIMESTAMP_COLUMN),
    unique_key="fact_sales_key",
    partitioning=by_month(
        "sale_date", fixed_by=("fact_sales_key",), shown_as="sale_month"
    ),
)
"""Sales fact table with a composite key. Correcting a key column adds a second row for the sale."""

FCT_SALES_BY_SALE = replace(FCT_SALES, unique_key="sale_key")
"""The same fact table keyed by ``sale_key``, with one row per sale."""

SOURCE_TABLES = (*(dimension.source for dimension in DIMENSIONS), SALES)
MARTS = (*(dimension.mart for dimension in DIMENSIONS), FCT_SALES)

REQUIRED_SALE_COLUMNS = ("sale_id", "customer_id", "product_id", "sale_date")
REQUIRED_RAW_SALE_COLUMNS = tuple(
    STG_SALES.columns[name] for name in REQUIRED_SALE_COLUMNS
)

MODEL_CHECKS = (
    *(
        Check(model.name, dimension.id, kind)
        for dimension in DIMENSIONS
        for model in (dimension.staging, dimension.mart)
        for kind in (UNIQUE, NOT_NULL)
    ),
    *(Check(STG_SALES.name, column, NOT_NULL) for column in REQUIRED_SALE_COLUMNS),
)
"""Data quality checks for the staging views and dimension tables."""

RAW_CHECKS = (
    *(
        Check(dimension.entity, dimension.raw_id, kind)
        for dimension in DIMENSIONS
        for kind in (UNIQUE, NOT_NULL)
    ),
    *(Check(SALES.name, column, NOT_NULL) for column in REQUIRED_RAW_SALE_COLUMNS),
)
"""Equivalent data quality checks for the raw tables."""
