"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date

from numpy import ndarray
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidestar.functions.money import total
from tidestar.tables.scratch import write_copy

_MEASURES = ("recency_days", "n_sales", "revenue")


def segment_customers(
    sales: DataFrame, as_of: date, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster customers with a paid purchase before ``as_of`` using k-means.

    The three features are log-scaled and standardised, so neither the largest accounts nor any one
    feature's scale dominates the distances. Segments are numbered from 0 by ascending mean revenue.
    """
    paid_sales = sales.filter(
        F.col("customer_id").isNotNull()
        & (F.col("sale_amount") > 0)
        & (F.col("sale_date") < as_of)
    )
    rfm_table = write_copy(
        paid_sales.groupBy("customer_id").agg(
            F.datediff(F.lit(as_of), F.max("sale_date")).alias("recency_days"),
            F.count("*").alias("n_sales"),
            total("sale_amount").alias("revenue"),
        ),
        **{
            name: F.array(F.avg(F.log1p(name)), F.stddev_pop(F.log1p(name)))
            for name in _MEASURES
        },
    )
    customers = rfm_table.rows
    if not rfm_table.row_count:
        return customers.withColumn("segment", F.lit(0))

    scaled_features = []
    for name in _MEASURES:
        mean, stddev = rfm_table.metrics[name]
        scaled_features.append(
            (F.log1p(name) - mean) / stddev if stddev > 1e-9 else F.lit(0.0)
        )
    features_df = customers.select(
        array_to_vector(F.array(*scaled_features)).alias("features")
    )

    centroids = (
        KMeans(k=num_segments, seed=seed, tol=0.01).fit(features_df).clusterCenters()
    )
    clustered_df = customers.withColumn(
        "cluster", _nearest_centroid_index(scaled_features, centroids)
    )
    mean_revenues = (
        clustered_df.groupBy("cluster").agg(F.avg("revenue").alias("mean")).collect()
    )
    sorted_clusters = [
        row.cluster
        for row in sorted(mean_revenues, key=lambda row: (row.mean, row.cluster))
    ]
    segment = F.array_position(F.lit(sorted_clusters), F.col("cluster")) - 1
    return clustered_df.select(*customers.columns, segment.cast("int").alias("segment"))


def _nearest_centroid_index(features: list[Column], centroids: list[ndarray]) -> Column:
    """Return the 1-based index of the centroid closest to the feature vector."""
    squared_distances = F.array(
        *(
            sum((x - c) ** 2 for x, c in zip(features, centroid.tolist()))
            for centroid in centroids
        )
    )
    return F.array_position(squared_distances, F.array_min(squared_distances))
