"""Predict product categories from the words in product names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    log1p,
    lower,
    regexp_extract_all,
    struct,
)

from tillstar.cleaning.rules import nullified_columns
from tillstar.functions.numbers import is_valid_weight
from tillstar.operators.joins import HotKeys, join_dimension, with_group_totals
from tillstar.sources.locations import Location, read_input
from tillstar.workspace import materialize


def predict_product_category(
    spark: SparkSession, landed: Location, hold_out_every: int = 5
) -> DataFrame:
    """Return a ``predicted_category`` for each product that cleaning would drop for a missing category.

    Products whose ``row_index`` is divisible by ``hold_out_every`` are held out of training and also
    scored, so accuracy can be measured against their actual ``category``. Rows without a name or a
    parseable weight are excluded as invalid.
    """
    cleaned_cols = nullified_columns("legacy_products")
    products = (
        read_input(spark, landed, "legacy_products")
        .filter(
            cleaned_cols["product_name"].isNotNull() & is_valid_weight(col("weight"))
        )
        .select(
            "row_index",
            lower("product_name").alias("name"),
            cleaned_cols["category"].alias("category"),
        )
    )
    is_training = isnotnull("category") & (col("row_index") % hold_out_every != 0)
    training_df = products.filter(is_training)
    scoring_df = products.filter(~is_training)
    majority_class = (
        training_df.groupBy("category")
        .count()
        .orderBy(desc("count"), "category")
        .select("category")
        .limit(1)
    )
    name_predictions = classify_names(scoring_df, fit_word_weights(training_df))
    scored_df = join_dimension(scoring_df, name_predictions, "name", "left")
    prediction = coalesce("predicted_category", majority_class.scalar())
    return scored_df.select(
        "row_index", "category", prediction.alias("predicted_category")
    )


def fit_word_weights(training_df: DataFrame) -> DataFrame:
    """Compute a weight for each ``word`` in a ``name`` and each ``category`` it co-occurs with.

    The weight, ``evidence``, is ``-log(1 - P(category | word))``, smoothed to down-weight rare words.
    Summing it over a name's words combines their probabilities as a noisy-OR.
    """
    counts = materialize(
        _explode_words(training_df)
        .groupBy("word", "category")
        .agg(count("*").alias("together"))
    )
    counts = with_group_totals(counts, "word", F.sum("together").alias("seen"))
    evidence = -log1p(-col("together") / (col("seen") + 2))
    # Decimal sums are order-independent, which keeps tie-breaking deterministic across runs.
    return counts.select(
        "word", "category", evidence.cast("decimal(12,8)").alias("evidence")
    )


def classify_names(products: DataFrame, word_weights: DataFrame) -> DataFrame:
    """Return the ``predicted_category`` for each distinct ``name`` that contains a known word."""
    words = _explode_words(products.select("name").distinct())
    weighted_words = join_dimension(
        words, word_weights, "word", "inner", HotKeys(_explode_words(products), "word")
    )
    scores = weighted_words.groupBy("name", "category").agg(
        F.sum("evidence").alias("score")
    )
    return scores.groupBy("name").agg(
        F.max(struct("score", "category"))["category"].alias("predicted_category")
    )


def _explode_words(products: DataFrame) -> DataFrame:
    words = regexp_extract_all("name", lit(r"[\p{L}\p{N}]+"), 0)
    return products.withColumn("word", explode(array_distinct(words)))
