"""Streaming jobs configured with their warehouse sources, target tables and checkpoints."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame

from tidestar.plans.erasure import erase_customers, without_erased
from tidestar.plans.marts import Mart
from tidestar.sources.feeds import FEED_SCHEMAS, read_feed
from tidestar.star import CUSTOMER, FCT_SALES, SALES
from tidestar.streaming import landing, monitors, upserts
from tidestar.tables import Layer, Table


class WarehouseStreams:
    """Rerunnable streaming jobs that each update one table from the change feeds and return it.

    ``feeds`` maps the ``sales`` and ``customer`` feeds to their source directories. Checkpoints,
    quarantine tables and other job state are stored in ``state``. A table maintained by a stream
    should not also be the target of a watermark-based load.

    Changes to erased customers are dropped, and their sales are ingested with a null customer ID.
    A fact table whose key includes the customer therefore quarantines those sales.
    """

    NAMES = (
        "raw_sales",
        "sales_changes",
        "dim_customer",
        "fct_sales",
        "region_revenue",
        "load_metrics",
        "early_sales",
    )

    def __init__(
        self,
        feeds: Mapping[str, str],
        raw: Layer,
        marts: Layer,
        state: Layer,
        fact: Mart = FCT_SALES,
    ):
        self._feeds = feeds
        self._raw = raw
        self._marts = marts
        self._state = state
        self._fact = fact

    def raw_sales(self) -> Table:
        """Upsert the latest version of each sale into the raw sales table."""
        target = self._raw.table(SALES.name, SALES.partitioning)
        quarantine = self._rejected("raw_sales")
        checkpoint = self._progress("raw_sales")
        upserts.stream_upsert(
            self._changes("sales"), target, SALES.key, quarantine, checkpoint
        )
        return target

    def sales_changes(self) -> Table:
        """Append each sales change to the change log exactly once."""
        target = self._raw.table("sales_changes", landing.BY_COMMIT_DAY)
        landing.land_changes(
            self._changes("sales"), target, self._progress("sales_changes")
        )
        return target

    def dim_customer(self) -> Table:
        """Update the customer dimension table."""
        return self._mart(CUSTOMER.mart)

    def fct_sales(self) -> Table:
        """Update the sales fact table."""
        return self._mart(self._fact)

    def region_revenue(self) -> Table:
        """Update revenue by region and month, counting only sales received through the feed."""
        target = self._marts.table("region_revenue")
        checkpoint = self._progress("region_revenue")
        counted_sales = self._state.table("counted_sales", SALES.partitioning)
        upserts.stream_region_revenue(
            self._as_delivered("sales"), counted_sales, target, checkpoint
        )
        return target

    def load_metrics(self) -> Table:
        """Update the hourly volume and data quality metrics for the sales feed."""
        target = self._marts.table("load_metrics")
        checkpoint = self._progress("load_metrics")
        monitors.stream_load_metrics(
            self._as_delivered("sales"), target, self._state, checkpoint
        )
        return target

    def early_sales(self, grace_period: timedelta = timedelta(hours=1)) -> Table:
        """Track sales changes committed before their customer. Raw-layer customers count as known."""
        target = self._marts.table("early_sales", monitors.BY_CUSTOMER)
        monitors.stream_early_facts(
            self._changes("sales"),
            self._changes("customer"),
            self._raw.read(CUSTOMER.entity),
            target,
            self._state,
            self._progress("early_sales"),
            grace_period,
        )
        return target

    def erase(self, customers_df: DataFrame) -> None:
        """Run ``erase_customers``, also covering the change log, early sales and quarantine tables."""
        jobs_with_quarantine = ("raw_sales", CUSTOMER.mart.name, self._fact.name)
        extra_tables = [
            self._raw.table("sales_changes"),
            self._marts.table("early_sales"),
            self._state.table(monitors.KNOWN_CUSTOMERS),
            *map(self._rejected, jobs_with_quarantine),
        ]
        erase_customers(customers_df, self._raw, self._marts, extra_tables)

    def _mart(self, model: Mart) -> Table:
        changes_df = self._changes(model.staging.raw_table)
        quarantine = self._rejected(model.name)
        upserts.stream_mart(
            changes_df, model, self._marts, quarantine, self._progress(model.name)
        )
        return model.table(self._marts)

    def _changes(self, feed: str) -> DataFrame:
        return without_erased(self._as_delivered(feed), self._raw)

    def _as_delivered(self, feed: str) -> DataFrame:
        """Read a feed without applying erasures, for jobs that store no customer data."""
        return read_feed(self._state.spark, self._feeds[feed], FEED_SCHEMAS[feed])

    def _rejected(self, job: str) -> Table:
        return self._state.table(f"{job}_rejected")

    def _progress(self, job: str) -> str:
        return f"{self._state.path}/{job}_progress"
