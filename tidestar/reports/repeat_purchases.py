"""Repeat purchase propensity scoring."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidestar.functions.nulls import all_not_null
from tidestar.tables.scratch import temporary_copy

_RECENT_DAYS = (30, 90, 180)


def score_repeat_purchases(
    sales: DataFrame, cutoff: date, months: int = 3
) -> DataFrame:
    """Predict each existing customer's probability of buying within ``months`` of the cutoff.

    A logistic regression is trained with the cutoff shifted back by ``months``, so all training
    labels are known at ``cutoff``. The returned ``bought_again`` column is the actual outcome from
    later sales and is never used for training.
    """
    valid_sales = sales.filter(all_not_null("customer_id", "sale_date"))
    scoring_df = _summarize_purchase_history(
        valid_sales, F.lit(cutoff), F.add_months(F.lit(cutoff), months)
    )
    training_df = _summarize_purchase_history(
        valid_sales, F.add_months(F.lit(cutoff), -months), F.lit(cutoff)
    )

    with temporary_copy(training_df, buyers=F.count_if("bought_again")) as training_set:
        positive_count = training_set.metrics["buyers"]
        if 0 < positive_count < training_set.row_count:
            probability = _fit_logistic_regression(training_set.rows)
        else:
            probability = F.lit((positive_count + 1) / (training_set.row_count + 2))
    return scoring_df.select(
        "customer_id", "prior_sales", "bought_again", probability.alias("probability")
    )


def _fit_logistic_regression(training_df: DataFrame) -> Column:
    """Fit the model and return it as a column expression, so scoring needs no feature vectors."""
    features = _build_features()
    labelled_df = training_df.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col("bought_again").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.005, tol=1e-4).fit(labelled_df)
    terms = (
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def _summarize_purchase_history(
    sales: DataFrame, cutoff: Column, label_end: Column
) -> DataFrame:
    """Aggregate pre-cutoff sales per customer and flag purchases in ``[cutoff, label_end)``."""
    sale_date = F.col("sale_date")
    age_days = F.when(sale_date < cutoff, F.datediff(cutoff, sale_date))
    return (
        sales.filter(sale_date < label_end)
        .groupBy("customer_id")
        .agg(
            F.count(age_days).alias("prior_sales"),
            F.min(age_days).alias("recency"),
            F.max(age_days).alias("tenure"),
            *(
                F.count_if(age_days <= days).alias(f"sales_in_{days}")
                for days in _RECENT_DAYS
            ),
            F.max(sale_date >= cutoff).alias("bought_again"),
        )
        .filter(F.col("prior_sales") > 0)
    )


def _build_features() -> list[Column]:
    # Sales per day while the customer was active, smoothed for customers with a short history.
    purchase_rate = F.col("prior_sales") / (F.col("tenure") - F.col("recency") + 30)
    overdue_sales = purchase_rate * F.col("recency")
    log_counts = [F.log1p(f"sales_in_{days}") for days in _RECENT_DAYS]
    return [
        F.log1p("recency"),
        F.log(purchase_rate),
        F.log1p(overdue_sales),
        *log_counts,
    ]
