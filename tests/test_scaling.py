"""Test query plan properties that affect scalability, such as shuffles, skew handling and column pruning."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    floor,
    lit,
    md5,
    spark_partition_id,
    substring,
    when,
)

from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    get_final_plan,
    collect_rows,
    count_shuffled_rows,
    count_shuffles_with_column,
)
from tests.conftest import LARGE_DATA_CONF
from tests.made_up import make_order, make_product, make_sale, make_store, write_tables
from tillstar import Star
from tillstar.analytics.products import revenue_at_historic_prices
from tillstar.analytics.revenue import peak_trading_hours, revenue_rollup
from tillstar.analytics.sql import (
    PEAK_TRADING_HOURS,
    REVENUE_AT_HISTORIC_PRICES,
    REVENUE_ROLLUP,
)
from tillstar.cleaning.tables import clean_table
from tillstar.operators.baskets import Baskets
from tillstar.operators.components import connected_components
from tillstar.operators.joins import join_dimension
from tillstar.operators.pagerank import co_occurrence_pagerank
from tillstar.operators.similar_text import find_similar_pairs
from tillstar.paths import StoragePath
from tillstar.plans.building import WIDE_ATTRIBUTES, enrich_orders
from tillstar.reports import business
from tillstar.reports.sql import WIDE_ORDERS
from tillstar.schemas import LANDED_SCHEMAS
from tillstar.streaming.monthly_revenue import stream_monthly_revenue
from tillstar.streaming.orders import stream_orphan_orders
from tillstar.streaming.sql import MONTHLY_REVENUE, ORPHAN_ORDERS
from tillstar.workspace import materialize, materialize_with_cleanup, get_scratch_dir


@pytest.mark.parametrize("table", LANDED_SCHEMAS)
def test_cleaning_uses_no_shuffles_or_python_udfs(spark, small, table):
    plan = get_final_plan(clean_table(spark, small, table))
    assert "Exchange" not in plan and "Python" not in plan


def test_reports_prune_unused_order_columns(spark, small):
    plan = get_final_plan(business.revenue_by_store_type(spark, small))
    assert (
        "struct<store_code:string,product_code:string,product_quantity:bigint>" in plan
    )


@pytest.fixture
def mostly_sound(tmp_path) -> Path:
    """Write 2,000 valid single-order sales, a corrected and an invalid sale time, four orphans and an invalid order."""
    sale_time = "2021-1-1 12:00:00"
    orphan_orders = [
        *[make_order(2000, "S", "P", 1, row_index=-1)] * 2,
        make_order(1, "?", "?", 1),
        make_order(1, "P", None, 1),
    ]
    return write_tables(
        tmp_path / "landed",
        legacy_orders=[
            *[make_order(n, "S", "P", 1) for n in range(2000)],
            *orphan_orders,
            make_order(1, "S", "P", 10**6),
        ],
        legacy_dates=[
            *[make_sale(n, sale_time) for n in (*range(2000), 7)],
            make_sale(8, sale_time, sale_year="20211"),
        ],
        legacy_store_details=[make_store("S")],
        legacy_products=[make_product("P")],
    )


def test_orphan_detection_does_not_shuffle_one_key_per_order(
    spark, mostly_sound, monkeypatch
):
    shuffled_row_counts = {}

    def materialize_spy(df: DataFrame) -> DataFrame:
        shuffled_row_counts[df.columns[0]] = count_shuffled_rows(df)
        return materialize(df)

    monkeypatch.setattr("tillstar.star.materialize", materialize_spy)
    valid_df, flagged = Star.open(spark, mostly_sound).screened()
    assert (valid_df.count(), flagged.orders.count()) == (2001, 4)
    assert 0 < shuffled_row_counts["store_code"] < 10


def test_orphan_stream_cleans_up_intermediate_tables(spark, mostly_sound):
    intermediate_glob = StoragePath(spark, f"{get_scratch_dir(spark)}/intermediate-*")
    tables_before = set(intermediate_glob.matching_names())
    assert_matches_sql(
        stream_orphan_orders(spark, mostly_sound), ORPHAN_ORDERS, mostly_sound
    )
    assert set(intermediate_glob.matching_names()) == tables_before


@pytest.fixture
def hot_facts(spark) -> DataFrame:
    """Return a skewed fact table where a third of the rows have key 7 and a third have a null key."""
    row_id = col("id")
    return spark.range(90_000).withColumn(
        "key", when(row_id % 3 == 0, 7).when(row_id % 3 == 1, row_id % 1000)
    )


@pytest.fixture
def grouped_dimension(spark) -> DataFrame:
    return (
        spark.range(1800)
        .groupBy((col("id") % 900).alias("key"))
        .agg(F.max("id").alias("value"))
    )


def test_hot_and_null_keys_are_salted_across_partitions(
    hot_facts, grouped_dimension, many_partitions
):
    joined_df = join_dimension(hot_facts, grouped_dimension, "key", "left")
    assert_same_rows(
        collect_rows(joined_df),
        collect_rows(hot_facts.join(grouped_dimension, "key", "left")),
    )
    partition_stats_df = joined_df.groupBy(spark_partition_id()).agg(
        F.count("*"), F.sum("value")
    )
    assert max(count for _, count, _ in collect_rows(partition_stats_df)) < 20_000


@pytest.mark.parametrize(
    "hot_files", [range(1500), [777]], ids=["in every file", "in one file"]
)
def test_hot_key_is_salted_regardless_of_file_layout(
    spark, grouped_dimension, tmp_path, configure, hot_files
):
    configure(
        {
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "2000",
            **LARGE_DATA_CONF,
        }
    )
    for day in range(1500):
        keys = (
            [7] * (15_000 // len(hot_files))
            if day in hot_files
            else list(range(day, day + 10))
        )
        (tmp_path / f"day={day}").mkdir()
        pq.write_table(
            pa.table({"id": range(len(keys)), "key": keys}),
            tmp_path / f"day={day}/part-0.parquet",
        )
    joined_df = join_dimension(
        spark.read.parquet(str(tmp_path)), grouped_dimension, "key", "left"
    )
    partition_counts = collect_rows(
        joined_df.groupBy(spark_partition_id()).agg(count_if(col("value") == 907))
    )
    assert (
        sum(count for _, count in partition_counts) >= 15_000
        and max(count for _, count in partition_counts) < 5000
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_null_keys_do_not_cause_extra_dimension_shuffle(
    hot_facts, grouped_dimension, many_partitions, how
):
    facts_df = hot_facts.filter(~col("key").eqNullSafe(7))
    joined_df = join_dimension(facts_df, grouped_dimension, "key", how)
    plan = get_final_plan(joined_df)
    assert plan.count("Exchange") == 2 and "_salt" not in plan
    assert_same_rows(
        collect_rows(joined_df),
        collect_rows(facts_df.join(grouped_dimension, "key", how)),
    )


def test_orders_and_sale_times_are_each_shuffled_once(spark, medium, many_partitions):
    plan = get_final_plan(Star.open(spark, medium).sales_by("user_uuid"))
    assert (
        plan.count("Exchange") == plan.count("Exchange hashpartitioning(date_uuid") == 2
    )


@pytest.mark.parametrize(
    ("report", "time_shuffles"),
    [
        (business.top_months, 1),
        (business.top_year_months, 1),
        (business.revenue_by_store_type, 0),
        (business.country_store_revenue, 0),
    ],
)
def test_revenue_reports_shuffle_sale_times_at_most_once_without_salting(
    spark, tmp_path, configure, report, time_shuffles
):
    orders = [make_order(n, "S", "hot" if n % 3 else f"P{n}", 1) for n in range(6000)]
    landing_dir = write_tables(
        tmp_path,
        legacy_orders=orders + [make_order(0, "S", "hot", 1, date_uuid=None)] * 2000,
        legacy_dates=[make_sale(n, "2021-1-1 12:00:00") for n in range(6000)],
        legacy_products=[make_product(f"P{n}") for n in range(6000)],
    )
    configure(
        {
            "spark.sql.shuffle.partitions": "2000",
            "spark.sql.autoBroadcastJoinThreshold": "20k",
        }
    )
    plan = report(spark, landing_dir)._jdf.queryExecution().executedPlan().toString()
    assert "_salt" not in plan and "SortMergeJoin [product_code" in plan
    assert (
        plan.count("hashpartitioning(date_uuid") == 2 * time_shuffles
        and "hashpartitioning(_match" not in plan
    )
    assert plan.index("partial_sum(cast(product_quantity") > plan.index(
        "SortMergeJoin [product_code"
    )


def test_small_dimensions_are_broadcast_and_large_ones_salted(
    spark, awkward, configure
):
    plan = get_final_plan(business.revenue_by_store_type(spark, awkward))
    assert plan.count("BroadcastHashJoin") == 2 and "_salt" not in plan
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_final_plan(business.revenue_by_store_type(spark, awkward))
    assert "Broadcast" not in plan and "_salt" in plan


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (enrich_orders, WIDE_ORDERS),
        (revenue_at_historic_prices, REVENUE_AT_HISTORIC_PRICES),
        (stream_monthly_revenue, MONTHLY_REVENUE),
    ],
    ids=["wide orders", "as-of join", "stream"],
)
def test_salting_preserves_results(spark, awkward, many_partitions, query, statement):
    assert_matches_sql(query(spark, awkward), statement, awkward)


def test_orders_are_shuffled_once_for_five_large_dimensions(
    spark, tiny_shop, many_partitions
):
    lines_df = Star.open(spark, tiny_shop).order_lines(optional=WIDE_ATTRIBUTES)
    assert count_shuffles_with_column(lines_df, "product_quantity") == 1


@pytest.mark.parametrize("buyer", ["trade account", None])
def test_orders_with_hot_or_null_user_key_join_correctly_without_skew(
    spark, tmp_path, many_partitions, buyer
):
    orders = [make_order(1, "S", "P", 1, row_index=0, user_uuid=buyer)] * 8000 + [
        make_order(1, "S", "unknown", 1)
    ]
    landing_dir = write_tables(
        tmp_path,
        legacy_orders=orders,
        legacy_products=[make_product("P")],
        legacy_dates=[make_sale(1, "2021-1-1 12:00:00")],
    )
    lines_df = Star.open(spark, landing_dir).order_lines(
        "revenue", optional=["user_country", "sale_time"]
    )
    count_exprs = [F.count(name) for name in ("revenue", "sale_time", "user_country")]
    _, revenue_counts, time_counts, country_counts = zip(
        *collect_rows(lines_df.groupBy(spark_partition_id()).agg(*count_exprs)),
        strict=True,
    )
    assert (sum(revenue_counts), sum(time_counts), sum(country_counts)) == (
        8000,
        8000,
        0,
    ) and max(revenue_counts) < 2000


def test_duplicate_orders_are_distributed_across_partitions(
    spark, tmp_path, many_partitions
):
    duplicate_orders = [make_order(1, "S", "P", 1, row_index=0)] * 8000
    landing_dir = write_tables(
        tmp_path, legacy_orders=duplicate_orders, legacy_products=[make_product("P")]
    )
    lines_df = Star.open(spark, landing_dir).order_lines("revenue")
    partition_counts = collect_rows(
        lines_df.groupBy(spark_partition_id()).agg(F.count("revenue"))
    )
    assert (
        sum(count for _, count in partition_counts) == 8000
        and max(count for _, count in partition_counts) < 2000
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [(revenue_rollup, REVENUE_ROLLUP), (peak_trading_hours, PEAK_TRADING_HOURS)],
    ids=["per line", "per sale"],
)
def test_analytics_on_wide_table_need_no_joins(spark, small, query, statement):
    result_df = query(
        spark, Star.open(spark, small).with_wide_orders(enrich_orders(spark, small))
    )
    assert "Join" not in get_final_plan(result_df)
    assert_matches_sql(result_df, statement, small)


def test_huge_basket_avoids_pair_enumeration(spark):
    huge_basket_df = spark.range(100_000).select(
        lit(-1).alias("basket"), col("id").alias("item")
    )
    repeated_pair_df = spark.range(4).select(
        (col("id") / 2).cast("int").alias("basket"), (col("id") % 2).alias("item")
    )
    baskets = Baskets(huge_basket_df.union(repeated_pair_df))
    assert [tuple(row) for row in baskets.pairs(3).collect()] == [(0, 1, 3, 3, 3)]
    ranks_df = co_occurrence_pagerank(baskets, iterations=2, damping=0.85)
    stats = ranks_df.agg(
        F.min("neighbours"), F.max("neighbours"), F.sum("score")
    ).first()
    assert tuple(stats) == pytest.approx((99_999, 99_999, 1))


def test_pagerank_shuffles_basket_lines_once_not_per_iteration(spark, monkeypatch):
    shuffled_row_counts = []

    def materialize_spy(df: DataFrame) -> DataFrame:
        shuffled_row_counts.append(count_shuffled_rows(df))
        return materialize(df)

    for module in ("baskets", "pagerank"):
        monkeypatch.setattr(f"tillstar.operators.{module}.materialize", materialize_spy)
    # Half of the lines are in two-item baskets; the rest are in single-item baskets.
    line_id = col("id")
    basket_id = when(line_id < 20_000, floor(line_id / 2)).otherwise(line_id)
    baskets = Baskets(
        spark.range(40_000).select(
            basket_id.alias("basket"), (line_id % 5).alias("item")
        )
    )
    assert 0 < sum(shuffled_row_counts) < 40_000
    shuffled_row_counts.clear()
    ranks_df = co_occurrence_pagerank(baskets, iterations=4, damping=0.85)
    assert 0 < sum(shuffled_row_counts) < 30_000
    assert_same_rows(collect_rows(ranks_df), [(item, 2, 0.2) for item in range(5)])


def test_many_large_baskets_avoid_pair_enumeration(spark):
    # Each basket has 4,000 items (eight million pairs) and shares half of its items with the next basket.
    basket_id = floor(col("id") / 4000)
    item_offset = col("id") % 4000
    baskets = Baskets(
        spark.range(160_000).select(
            basket_id.alias("basket"), (basket_id * 2000 + item_offset).alias("item")
        )
    )
    assert baskets.pairs(3).isEmpty()
    assert sorted(
        collect_rows(baskets.neighbour_counts().groupBy("neighbours").count())
    ) == [(3999, 4000), (5999, 78_000)]


@pytest.mark.parametrize(
    "first_name", ["josephine ", "josephine " * 30], ids=["short", "long"]
)
def test_large_block_with_common_prefix_avoids_all_pairs_comparison(spark, first_name):
    surname = substring(md5((col("id") % 29_990).cast("string")), 1, 14)
    names_df = spark.range(30_000).select(
        "id", lit(0).alias("group"), concat(lit(first_name), surname).alias("text")
    )
    assert find_similar_pairs(names_df, max_edits=2).count() == 10


def test_iterative_operator_keeps_only_last_intermediate_table(spark):
    intermediate_glob = StoragePath(spark, f"{get_scratch_dir(spark)}/intermediate-*")
    count_before = len(intermediate_glob.matching_names())
    chain_df = spark.range(40).select(
        col("id").alias("node"), (col("id") + 1).alias("other")
    )
    assert connected_components(chain_df).filter("component = 0").count() == 40
    assert len(intermediate_glob.matching_names()) == count_before + 1
    assert (
        materialize_with_cleanup(
            lambda: connected_components(chain_df.limit(2))
        ).count()
        == 2
    )
    assert len(intermediate_glob.matching_names()) == count_before + 2


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
