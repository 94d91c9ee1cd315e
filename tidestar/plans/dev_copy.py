"""A small, deterministic sample of the raw tables for development."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tidestar.functions.keys import hashed_key
from tidestar.session import run_concurrently
from tidestar.sources.base import SourceTable
from tidestar.star import CUSTOMER, PRODUCT, REGION, SALES
from tidestar.tables import Layer


def sample_dev_copy(
    raw: Mapping[str, DataFrame], dev_layer: Layer, key_prefix: str = "0"
) -> None:
    """Copy the customers whose hashed key starts with ``key_prefix``, along with related rows.

    Each hex digit keeps one customer in sixteen, the same ones on every run. All their sales and
    those sales' products and regions are included, preserving the referential integrity of ``raw``.
    """

    def write_table(table: SourceTable, df: DataFrame) -> None:
        dev_layer.table(table.name, table.partitioning).replace(df)

    is_sampled = hashed_key(CUSTOMER.raw_id).startswith(key_prefix)
    write_table(SALES, raw[SALES.name].filter(is_sampled))

    dimension_samples = [(CUSTOMER.source, raw[CUSTOMER.entity].filter(is_sampled))]
    for dimension in (PRODUCT, REGION):
        referenced_keys_df = (
            dev_layer.read(SALES.name).select(dimension.raw_id).distinct()
        )
        df = raw[dimension.entity]
        dimension_samples.append(
            (
                dimension.source,
                df.join(referenced_keys_df, dimension.raw_id, "left_semi"),
            )
        )
    run_concurrently(
        dev_layer.spark, lambda sample: write_table(*sample), dimension_samples
    )
