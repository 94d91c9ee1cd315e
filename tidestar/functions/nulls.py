"""Multi-column null predicates. Unlike ``dropna``, they are pushed down to Parquet scans."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidestar.functions.names import quoted


def all_not_null(*columns: str) -> Column:
    """Return a predicate that is true when every column is non-null."""
    return F.expr(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns) or "TRUE"
    )


def any_null(*columns: str) -> Column:
    """Return a predicate that is true when at least one column is null."""
    return F.expr(" OR ".join(f"{quoted(name)} IS NULL" for name in columns) or "FALSE")
