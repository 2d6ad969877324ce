"""Ad hoc SQL queries against the star schema."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.star import Star, StarSource


def query_star(
    spark: SparkSession,
    source: StarSource,
    sql: str = "SHOW VIEWS",
    source_names: bool = False,
) -> DataFrame:
    """Run a Spark SQL query over the six star schema tables, with each dimension deduplicated by key."""
    Star.open(spark, source).create_views(source_names)
    return spark.sql(sql)
