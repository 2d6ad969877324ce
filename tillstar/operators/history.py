"""Build slowly changing dimension (SCD) Type 2 history from repeated observations of a record."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, struct, when

from tillstar.operators.ordering import OrderedRows


def build_scd2_history(
    observations: DataFrame,
    key: str,
    values: Sequence[str],
    time: str,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Collapse each key's consecutive observations with equal ``values`` into one row per version.

    Observations are ordered by ``time``, then ``ties``, and compared with null-safe equality. Each version
    has a one-based ``version_no``, ``valid_from`` (its first observation), ``valid_to`` (the start of
    the next version) and its number of ``observations``.
    """
    ordered = OrderedRows.of(
        observations.select(key, *values, time, *ties), [time, *ties], [key]
    )
    has_changed = ~col("previous").eqNullSafe(struct(*values))
    versioned = (
        ordered.with_previous(values)
        .with_running_totals({"version_no": has_changed.cast("int")})
        .rows
    )

    # Duplicate the first observation of each new version to close the previous version.
    closing_flags = when(
        has_changed & (col("version_no") > 1), lit([False, True])
    ).otherwise(lit([False]))
    is_closing = col("closing")
    version_groups = versioned.withColumn("closing", explode(closing_flags)).groupBy(
        key,
        (col("version_no") - is_closing.cast("int")).cast("int").alias("version_no"),
        *[
            when(is_closing, col("previous")[name]).otherwise(col(name)).alias(name)
            for name in values
        ],
    )
    return version_groups.agg(
        F.min(time).alias("valid_from"),
        F.min(when(is_closing, col(time))).alias("valid_to"),
        count_if(~is_closing).alias("observations"),
    )
