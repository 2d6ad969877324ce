import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.made_up import (
    make_order,
    make_product,
    make_sale,
    make_store,
    write_dirty_tables,
    write_tables,
)
from tillstar import Database, build_session

LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            # Sale timestamps are timezone-naive, so a session time zone with DST must not affect results.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(temp_dir / "derby.log")
    )
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_dir) -> Path:
    return data_dir / "sf0.001"


@pytest.fixture(scope="session")
def medium(data_dir) -> Path:
    return data_dir / "sf0.01"


@pytest.fixture(scope="session")
def large(data_dir) -> Path:
    return data_dir / "sf0.1"


@pytest.fixture(scope="session")
def odd(data_dir) -> Path:
    """Return the path to the dataset with nulls, duplicate rows and duplicate keys, or skip if it is missing."""
    if not (data_dir / "odd").exists():
        pytest.skip("The data folder has no odd tables.")
    return data_dir / "odd"


@pytest.fixture(scope="session")
def awkward(medium, tmp_path_factory) -> Path:
    """Write a copy of the medium dataset with extra nulls, duplicates, skewed keys and boundary values."""
    return write_dirty_tables(medium, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> Path:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure) -> None:
    """Disable partition coalescing and automatic broadcast joins to simulate large inputs."""
    configure(LARGE_DATA_CONF)


@pytest.fixture
def database(spark, tmp_path) -> Database:
    """Create an empty embedded Derby database. It runs inside Spark's JVM and opens no port."""
    return Database(spark, f"jdbc:derby:memory:{tmp_path};create=true")


@pytest.fixture
def tiny_shop(tmp_path) -> Path:
    """Write a dataset small enough to verify reports by hand: six stores, two products and four sales."""
    stores = [
        make_store(
            "WEB-1", locality="N/A", store_type="Web Portal", staff_numbers="300"
        ),
        make_store("GB-1", staff_numbers="10"),
        make_store("GB-2", store_type="Outlet", staff_numbers="20"),
        make_store("GB-3", locality="York", staff_numbers="5"),
        make_store("DE-1", locality="Bonn", country_code="DE", staff_numbers="7"),
        make_store(
            "DE-2",
            locality="Bonn",
            country_code="DE",
            store_type="Outlet",
            staff_numbers="8",
        ),
    ]
    sale_times = [
        "2021-12-31 20:00:00",
        "2021-12-31 22:00:00",
        "2022-1-1 01:00:00",
        "2022-1-1 02:00:01",
    ]
    order_lines = [
        ("WEB-1", "A", 2),
        ("GB-1", "B", 4),
        ("DE-1", "A", 3),
        ("DE-2", "B", 2),
    ]
    return write_tables(
        tmp_path / "shop",
        legacy_store_details=stores,
        legacy_products=[
            make_product("A", product_price="£99.00"),
            make_product("A"),
            make_product("B", product_price="£2.50"),
        ],
        legacy_dates=[
            make_sale(sale_id, time) for sale_id, time in enumerate(sale_times)
        ],
        legacy_orders=[
            make_order(sale_id, *line) for sale_id, line in enumerate(order_lines)
        ],
    )
