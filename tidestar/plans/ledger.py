"""An append-only sales ledger for querying revenue as of any commit.

A sale's first version is a ``posting``. A version with different values adds a ``reversal`` of the
previous values and a new posting, so stored entries are immutable.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidestar.functions.nulls import all_not_null
from tidestar.operators.lookup import join_lookup_tables
from tidestar.operators.newest import get_latest_per_key
from tidestar.operators.ordered import PreviousValue, add_window_measures
from tidestar.sources.feeds import CHANGE_ID, COMMITTED_AT
from tidestar.star import SALE_VALUE_COLUMNS, SALES
from tidestar.tables import Table
from tidestar.tables.scratch import temporary_copies

POSTING, REVERSAL = "posting", "reversal"


def initialize_ledger(ledger: Table, sales_df: DataFrame) -> None:
    """Post every sale with a null change ID and commit time, unless the ledger already exists."""
    if not ledger.exists():
        opening_df = sales_df.withColumns(
            {
                CHANGE_ID: F.lit(None).cast("long"),
                COMMITTED_AT: F.lit(None).cast("timestamp_ntz"),
            }
        )
        ledger.replace(
            _build_entries(
                opening_df,
                F.array(_build_entry(POSTING, F.struct(*SALE_VALUE_COLUMNS))),
            )
        )


def post_changes(ledger: Table, changes_df: DataFrame) -> int:
    """Append entries for change feed rows, in change ID order, and return the number appended.

    Rows with a null sale key are ignored, as is any change that is not after the sale's last entry.
    Duplicate deliveries and reruns therefore append nothing.
    """
    key = SALES.key
    values = F.struct(*SALE_VALUE_COLUMNS)
    with temporary_copies() as materialize:
        incoming_df = changes_df.filter(all_not_null(key)).select(
            key, CHANGE_ID, COMMITTED_AT, *SALE_VALUE_COLUMNS
        )
        incoming_df = materialize(incoming_df.distinct()).rows
        postings_df = ledger.read_beside(incoming_df).filter(
            F.col("entry_type") == POSTING
        )
        affected_df = postings_df.join(
            incoming_df.select(key).distinct(), key, "left_semi"
        )
        latest_postings_df = get_latest_per_key(affected_df, [key], [CHANGE_ID]).select(
            key, F.col(CHANGE_ID).alias("posted_by"), values.alias("posted")
        )
        is_unposted = F.col("posted_by").isNull() | (
            F.col(CHANGE_ID) > F.col("posted_by")
        )
        pending_df = materialize(
            join_lookup_tables(
                incoming_df, {key: latest_postings_df}, spread_by=CHANGE_ID
            ).filter(is_unposted)
        ).rows
        versions_df = add_window_measures(
            pending_df, [key], [CHANGE_ID], earlier=PreviousValue(values)
        )

    previous_values = F.coalesce("earlier", "posted")
    reversal = F.when(
        previous_values.isNotNull(), _build_entry(REVERSAL, previous_values)
    )
    entries = F.array_compact(F.array(reversal, _build_entry(POSTING, values)))
    return ledger.append(
        _build_entries(versions_df.filter(~values.eqNullSafe(previous_values)), entries)
    )


def get_entries_as_of(entries_df: DataFrame, change_id: int) -> DataFrame:
    """Return entries whose ``n_sales`` and ``saleamount`` sum to the state just after the change."""
    return entries_df.filter(
        F.col(CHANGE_ID).isNull() | (F.col(CHANGE_ID) <= change_id)
    )


def _build_entry(entry_type: str, values: Column) -> Column:
    sign = 1 if entry_type == POSTING else -1
    amount = values["saleamount"] if sign == 1 else -values["saleamount"]
    return F.struct(
        F.lit(entry_type).alias("entry_type"),
        values.withField("saleamount", amount).alias("sale"),
        F.lit(sign).alias("n_sales"),
    )


def _build_entries(versions_df: DataFrame, entries: Column) -> DataFrame:
    exploded_df = versions_df.select(
        SALES.key, CHANGE_ID, COMMITTED_AT, F.inline(entries)
    )
    return exploded_df.select(
        SALES.key, CHANGE_ID, "entry_type", COMMITTED_AT, "sale.*", "n_sales"
    )
