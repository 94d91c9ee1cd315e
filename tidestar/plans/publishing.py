"""Data quality enforcement: write-audit-publish for table versions and quarantine for bad rows."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidestar.operators.lookup import join_lookup_tables
from tidestar.operators.merge import staged_merge
from tidestar.operators.watermark import get_table_watermark
from tidestar.plans.dimensions import unknown_ids
from tidestar.plans.marts import Mart
from tidestar.quality.checks import Check, count_failing_rows
from tidestar.session import run_concurrently
from tidestar.sources.base import Source, SourceTable
from tidestar.star import DIMENSIONS, SALES, STG_SALES, Dimension
from tidestar.tables import Layer, Table
from tidestar.tables.scratch import materialize

_REQUIRED_COLUMNS_BY_REASON = {
    "null_customer": "customerid",
    "null_product": "productid",
    "null_date": "saledate",
}


@dataclass(frozen=True)
class PublishDecision:
    """Whether a table's candidate version was published, with its total and failing row counts."""

    table_name: str
    candidate_rows: int
    failing_rows: int
    published: bool


def publish_after_checks(
    source: Source,
    target_layer: Layer,
    tables: Sequence[SourceTable],
    checks: Sequence[Check],
) -> list[PublishDecision]:
    """Stage each table's next version, validate all its rows, and publish it only if it passes.

    Tables are validated independently. A failing candidate is discarded, and readers continue to
    see the previous version.
    """

    def audit_and_publish(table: SourceTable) -> PublishDecision:
        target = target_layer.table(table.name)
        delta_df = source.read(table, after=get_table_watermark(target))
        with staged_merge(
            target, target.widened(delta_df.schema), delta_df, table.key
        ) as merge:
            candidate = merge.draft
        table_checks = [check for check in checks if check.model == table.name]
        n_rows, n_failing = count_failing_rows(candidate.read(), table_checks)
        if n_failing:
            candidate.discard()
        else:
            candidate.publish()
        return PublishDecision(table.name, n_rows, n_failing, published=not n_failing)

    return run_concurrently(target_layer.spark, audit_and_publish, tables)


def load_fact_with_quarantine(
    raw_dfs: Mapping[str, DataFrame], fact: Mart, marts: Layer, quarantine: Table
) -> None:
    """Rebuild the fact table from raw sales that pass not-null and referential integrity checks.

    All other sales are quarantined with their raw values and all applicable ``reasons``. Region,
    amount and timestamp may be null.
    """
    sales_df = raw_dfs[SALES.name]

    # Unknown ids are usually few enough to broadcast, avoiding the shuffle of a dimension join.
    def find_unknown_ids(dimension: Dimension) -> tuple[str, DataFrame]:
        ids_df = materialize(
            unknown_ids(sales_df, raw_dfs[dimension.entity], dimension.raw_id)
        )
        reason = f"unknown_{dimension.entity}"
        return dimension.raw_id, ids_df.withColumn(reason, F.lit(reason))

    unknown_id_dfs = dict(run_concurrently(marts.spark, find_unknown_ids, DIMENSIONS))
    reasons = F.concat_ws(
        ",",
        *(
            F.when(F.col(column).isNull(), reason)
            for reason, column in _REQUIRED_COLUMNS_BY_REASON.items()
        ),
        *(f"unknown_{dimension.entity}" for dimension in DIMENSIONS),
    ).alias("reasons")
    checked_df = join_lookup_tables(
        sales_df, unknown_id_dfs, spread_by=SALES.key
    ).select(*sales_df.columns, reasons)
    quarantine.replace(checked_df.filter(F.col("reasons") != ""))
    fact.refresh(
        STG_SALES.apply(checked_df.filter(F.col("reasons") == "")),
        marts,
        full_refresh=True,
    )
