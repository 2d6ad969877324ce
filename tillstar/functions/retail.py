"""Business labels and measures for stores, products and cards."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    concat,
    cos,
    last_day,
    lit,
    radians,
    sin,
    sqrt,
    substring,
    when,
)

from tillstar.functions.cells import matches_fully

WEB_STORE_TYPE = "Web Portal"
WEB = "Web"
OFFLINE = "Offline"

AVAILABLE = "available"
WITHDRAWN = "withdrawn"

# Delivery weight classes, and the lower bound in kilograms of each class after the first.
WEIGHT_LABELS = ("small", "medium", "large", "freight")
WEIGHT_BOUNDS = (1, 10, 25)

EARTH_RADIUS_KM = 6371


def sales_channel(store_type: Column) -> Column:
    """Return ``Web`` for the web store and ``Offline`` for any other store type, including unknown ones."""
    return when(store_type == WEB_STORE_TYPE, WEB).otherwise(OFFLINE)


def availability_flag(
    status: Column, available: str = AVAILABLE, withdrawn: str = WITHDRAWN
) -> Column:
    """Return true for ``available``, false for ``withdrawn`` and null for any other status."""
    return when(status == available, True).when(status == withdrawn, False)


def weight_class(
    kilograms: Column,
    bounds: Sequence[float] = WEIGHT_BOUNDS,
    labels: Sequence[str] = WEIGHT_LABELS,
) -> Column:
    """Bucket a weight into a delivery class. Lower bounds are inclusive."""
    if len(labels) != len(bounds) + 1 or list(bounds) != sorted(bounds):
        raise ValueError("Give ascending bounds and one more label than bounds.")
    # Round first, since floating-point error can put a multipack's weight just below a bound.
    weight = F.round(kilograms, 9)
    cases = [
        when(weight < bound, label)
        for bound, label in zip(bounds, labels[:-1], strict=True)
    ]
    return coalesce(*cases, when(weight.isNotNull(), labels[-1]))


def last_valid_day(expiry_date: Column) -> Column:
    """Return the last day of a card's ``MM/YY`` expiry month, or null for any other format."""
    month = concat(
        lit("20"), substring(expiry_date, 4, 2), lit("-"), substring(expiry_date, 1, 2)
    )
    return when(
        matches_fully(expiry_date, r"(?:0[1-9]|1[0-2])/\d\d"),
        last_day(month.try_cast("date")),
    )


def great_circle_km(
    latitude_a: Column, longitude_a: Column, latitude_b: Column, longitude_b: Column
) -> Column:
    """Return the haversine distance in kilometres between two points given in degrees."""
    latitude_term = sin(radians(latitude_b - latitude_a) / 2) ** 2
    longitude_term = sin(radians(longitude_b - longitude_a) / 2) ** 2
    haversine = (
        latitude_term
        + cos(radians(latitude_a)) * cos(radians(latitude_b)) * longitude_term
    )
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )
