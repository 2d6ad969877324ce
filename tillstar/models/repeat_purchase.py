"""Predict repeat purchase probability for existing buyers."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    exp,
    isnotnull,
    lit,
    log,
    log1p,
    to_date,
    when,
)

from tillstar.star import Star, StarSource
from tillstar.workspace import materialize

DAYS_PER_YEAR = 365.25


def predict_repeat_purchase(
    spark: SparkSession, source: StarSource, year: int = 2024
) -> DataFrame:
    """Return the ``probability`` of a purchase in ``year`` and the actual outcome for each earlier buyer.

    A logistic regression is trained on the previous year's outcomes, so no data from ``year`` or later
    leaks into the predictions. Features for both cutoff dates are computed in one pass over the sales.
    """
    buyers = materialize(
        Star.open(spark, source)
        .sales_by("user_uuid")
        .groupBy("user_uuid")
        .agg(
            _features_before_year(year - 1).alias("earlier_habits"),
            _purchased_in_year(year - 1).cast("double").alias("label"),
            _features_before_year(year).alias("habits"),
            _purchased_in_year(year).alias("bought_again"),
        )
        .filter(isnotnull("habits"))
    )
    training_features = col("earlier_habits")
    training_df = buyers.filter(training_features.isNotNull()).select(
        array_to_vector(training_features).alias("features"), "label"
    )
    num_examples, num_positives = training_df.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if 0 < num_positives < num_examples:
        # Regularisation weakens as the training set grows, like a fixed prior on the coefficients.
        model = LogisticRegression(regParam=1 / num_examples, tol=1e-5).fit(training_df)
        terms = [
            col("habits")[i] * weight
            for i, weight in enumerate(model.coefficients.toArray().tolist())
        ]
        probability = F.round(1 / (1 + exp(-sum(terms, lit(model.intercept)))), 6)
    else:
        probability = lit((num_positives + 1) / (num_examples + 2))
    return buyers.select("user_uuid", "bought_again", probability.alias("probability"))


def _purchased_in_year(year: int) -> Column:
    return bool_or(F.year("sale_time") == year)


def _features_before_year(year: int) -> Column:
    """Compute a buyer's features as of the start of ``year``, or null if they have no earlier purchases."""
    years_ago = datediff(lit(date(year, 1, 1)), to_date("sale_time")) / DAYS_PER_YEAR
    sale_age = when(years_ago > 0, years_ago)
    recency = F.min(sale_age)
    tenure = F.max(sale_age)
    frequency = count(sale_age)
    # Expected number of purchases since the last one, at the buyer's historical purchase rate.
    expected_purchases = recency * frequency / (tenure - recency + 1)
    features = [
        recency,
        log1p(recency),
        log(frequency),
        log1p(count_if(sale_age <= 1)),
        log1p(expected_purchases),
    ]
    return when(frequency > 0, array(*features))
