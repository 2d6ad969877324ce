"""Customer segmentation with k-means."""

from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    count,
    floor,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tillstar.analytics.customers import AS_OF, compute_rfm_metrics
from tillstar.star import Star, StarSource
from tillstar.workspace import run_in_parallel, materialize

CELLS_PER_STDDEV = 20
NUM_RESTARTS = 3


def segment_customers(
    spark: SparkSession,
    source: StarSource,
    segments: int = 5,
    as_of: date = AS_OF,
    seed: int = 0,
) -> DataFrame:
    """Return each customer's recency, frequency and monetary (RFM) metrics and assigned ``segment``.

    Features are the standardised logarithms of the three metrics. Customers are first binned into
    a fine grid, so the cost per iteration does not depend on the number of customers. The best
    model across several restarts then assigns a segment to every customer.
    """
    customers = materialize(compute_rfm_metrics(Star.open(spark, source), as_of))
    if customers.isEmpty():
        return customers.withColumn("segment", lit(0))
    features = _standardised_features(customers)
    model = _fit_best_kmeans(_aggregate_to_grid(customers, features), segments, seed)
    return model.transform(
        customers.withColumn("features", array_to_vector(array(*features)))
    ).drop("features")


def _standardised_features(customers: DataFrame) -> list[Column]:
    log_cols = [
        log1p(greatest(name, lit(0)))
        for name in ("days_since", "sale_count", "revenue")
    ]
    moments = customers.agg(
        *[struct(avg(col), stddev_pop(col)) for col in log_cols]
    ).first()
    return [
        (col - mean) / (stddev or 1)
        for col, (mean, stddev) in zip(log_cols, moments, strict=True)
    ]


def _aggregate_to_grid(customers: DataFrame, features: list[Column]) -> DataFrame:
    cells = customers.groupBy(
        [floor(feature * CELLS_PER_STDDEV) for feature in features]
    ).agg(
        array_to_vector(array(*map(avg, features))).alias("features"),
        count("*").alias("customers"),
    )
    return materialize(cells.select("features", "customers"))


def _fit_best_kmeans(cells: DataFrame, segments: int, seed: int) -> KMeansModel:
    def fit(restart: int) -> KMeansModel:
        # The block solver fails when there are fewer cells than segments.
        kmeans = KMeans(
            k=segments, solver="row", maxIter=100, tol=0.005, seed=seed + restart
        )
        return kmeans.setWeightCol("customers").setPredictionCol("segment").fit(cells)

    models = run_in_parallel(cells.sparkSession, fit, range(NUM_RESTARTS)).values()
    return min(models, key=lambda model: model.summary.trainingCost)
