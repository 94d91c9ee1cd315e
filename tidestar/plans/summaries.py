"""Revenue aggregates that are maintained incrementally instead of fully recomputed."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidestar.functions.money import total
from tidestar.operators.merge import MergeResult, staged_merge
from tidestar.operators.watermark import filter_after_watermark, get_table_watermark
from tidestar.plans.results import LoadResult
from tidestar.star import SALES
from tidestar.tables import Table

BY_DAY_AND_REGION = {"sale_date": "saledate", "region_id": "regionid"}
BY_REGION_AND_MONTH = {
    "region_id": "regionid",
    "sale_month": "trunc(saledate, 'month')",
}

_SALES_VERSION = "sales_version"


class RevenueSummary:
    """Incrementally maintained ``n_sales`` and ``revenue`` per group of a raw sales table.

    ``group_exprs`` maps each grouping column to a SQL expression over the raw columns. The totals
    table records the sales version it reflects. If a run fails between the two writes, or another
    writer changes the sales, the version mismatch triggers a rebuild, preventing double counting.
    """

    def __init__(self, sales: Table, totals: Table, group_exprs: Mapping[str, str]):
        self._sales = sales
        self._totals = totals
        self._groups = group_exprs

    def catch_up(self) -> None:
        """Recompute the totals from the full sales table if they are out of date."""
        version = self._sales.current()
        if self._totals.notes().get(_SALES_VERSION) != version.number:
            signed_df = self._sales.read(version).withColumn("sign", F.lit(1))
            self._store(self._contributions(signed_df), version.number)

    def load(self, source_df: DataFrame) -> LoadResult:
        """Load the sales that are newer than the table's watermark and update the totals."""
        watermark = get_table_watermark(self._sales)
        merge = self.upsert(filter_after_watermark(source_df, watermark))
        return LoadResult.of_merge(self._sales.name, merge, watermark)

    def upsert(self, delta_df: DataFrame, only_if: Column | None = None) -> MergeResult:
        """Upsert sales, adding the new rows to the totals and subtracting the rows they replace."""
        self.catch_up()
        base = self._sales.current()
        with staged_merge(
            self._sales, base, delta_df, SALES.key, only_if=only_if
        ) as merge:
            if merge.delta_rows:
                version = merge.draft.publish()
                adjustments_df = self._contributions(_to_signed_deltas(merge.changes()))
                self._store(
                    adjustments_df.unionByName(self._totals.read()), version.number
                )
        return merge

    def _contributions(self, signed_df: DataFrame) -> DataFrame:
        return signed_df.select(
            *(
                F.expr(expression).alias(name)
                for name, expression in self._groups.items()
            ),
            F.col("sign").alias("n_sales"),
            (F.col("sign") * F.col("saleamount")).alias("revenue"),
        )

    def _store(self, contributions_df: DataFrame, sales_version: int) -> None:
        totals_df = contributions_df.groupBy(*self._groups).agg(
            F.sum("n_sales").alias("n_sales"), total("revenue").alias("revenue")
        )
        self._totals.replace(
            totals_df.filter("n_sales > 0"), notes={_SALES_VERSION: sales_version}
        )


def _to_signed_deltas(changes_df: DataFrame) -> DataFrame:
    """Return each change's after image with ``sign`` 1 and its before image with ``sign`` -1."""
    images_by_sign = F.create_map(F.lit(1), F.col("after"), F.lit(-1), F.col("before"))
    return (
        changes_df.select(F.explode(images_by_sign).alias("sign", "sale"))
        .filter(F.col("sale").isNotNull())
        .select("sale.*", "sign")
    )
