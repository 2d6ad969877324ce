"""Identity resolution for user accounts that probably belong to the same person or household."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    lower,
    translate,
    trim,
)

from tillstar.operators.components import connected_components, build_shared_token_edges
from tillstar.operators.joins import join_dimension, with_group_totals
from tillstar.operators.similar_text import find_similar_pairs
from tillstar.star import Star, StarSource
from tillstar.workspace import materialize


def match_duplicate_users(
    spark: SparkSession, source: StarSource, max_edits: int = 2
) -> DataFrame:
    """Find all user pairs with the same birth date and lower-cased names within edit distance ``max_edits``."""
    users_df = Star.open(spark, source).current(
        "dim_users", "first_name", "last_name", "date_of_birth"
    )
    names_df = users_df.select(
        col("user_uuid").alias("id"),
        col("date_of_birth").alias("group"),
        lower(concat_ws(" ", trim("first_name"), trim("last_name"))).alias("text"),
    )
    return find_similar_pairs(names_df, max_edits).toDF(
        "user_a", "user_b", "date_of_birth", "edits"
    )


def customer_identity_clusters(spark: SparkSession, source: StarSource) -> DataFrame:
    """Assign every user to a cluster of accounts linked, directly or transitively, by email address or card.

    The cluster ID is the smallest ``user_uuid`` in the cluster.
    """
    star = Star.open(spark, source)
    users_df = materialize(
        star.current("dim_users", "email_address").withColumnRenamed(
            "user_uuid", "node"
        )
    )

    email = translate(trim("email_address"), ascii_uppercase, ascii_lowercase)
    email_tokens_df = users_df.filter(col("email_address").contains("@")).select(
        "node", email.alias("token")
    )
    payments_df = star.orders.select(
        col("user_uuid").alias("node"), col("card_number").alias("token")
    )
    payments_df = materialize(payments_df.dropna().distinct())
    card_tokens_df = materialize(
        join_dimension(payments_df, users_df.select("node"), "node", "inner")
    )
    components_df = connected_components(
        build_shared_token_edges(email_tokens_df).unionByName(
            build_shared_token_edges(card_tokens_df)
        )
    )

    members_df = with_group_totals(
        components_df, "component", (count("*") + 1).alias("size")
    )
    roots_df = components_df.groupBy("component").agg((count("*") + 1).alias("size"))
    clusters_df = members_df.unionByName(roots_df.withColumn("node", col("component")))
    return users_df.join(clusters_df, "node", "left").select(
        col("node").alias("user_uuid"),
        coalesce("component", "node").alias("cluster_id"),
        coalesce("size", lit(1)).alias("cluster_size"),
    )
