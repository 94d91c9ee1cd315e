"""Input size checks for choosing a query plan."""

from pyspark.sql import DataFrame


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for the DataFrame is within its broadcast threshold.

    A DataFrame of unknown size, such as one read from a database, is never broadcastable.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) <= threshold
