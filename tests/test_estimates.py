"""Tests that sketch-based estimates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

from pyspark.sql.functions import col, lit, when

from tests.comparing import collect_rows, run_sql
from tests.made_up import make_sale, make_sale_id, make_store, write_tables
from tillstar import Star
from tillstar.analytics import estimates
from tillstar.analytics.sql import orders_with_non_null


def test_approx_customers_by_period_is_within_tolerance(spark, awkward):
    _, exact = run_sql(
        f"""SELECT store_country, year(sale_time) AS y, month(sale_time) AS m, count(*), count(DISTINCT user_uuid)
            FROM {orders_with_non_null("user_uuid", "sale_time", "store_country")} GROUP BY store_country, ROLLUP (y, m)""",
        awkward,
    )
    estimated = {
        row[:4]: row[4]
        for row in collect_rows(estimates.approx_customers_by_period(spark, awkward))
    }
    assert estimated.keys() == {row[:4] for row in exact}
    assert all(
        abs(estimated[row[:4]] - row[4]) <= max(2, 0.05 * row[4]) for row in exact
    )


def test_channel_overlap_is_exact_at_low_cardinality(spark, awkward):
    _, exact = run_sql(
        f"""SELECT y, count(*) FILTER (web), count(*) FILTER (offline), count(*) FILTER (web AND offline)
            FROM (SELECT year(sale_time) AS y, user_uuid, bool_or(location = 'Web') AS web,
                         bool_or(location = 'Offline') AS offline
                  FROM {orders_with_non_null("user_uuid", "sale_time", "location")} GROUP BY ALL) GROUP BY y""",
        awkward,
    )
    assert sorted(
        collect_rows(estimates.approx_channel_overlap(spark, awkward))
    ) == sorted(exact)


def test_estimates_are_within_tolerance_when_cardinality_exceeds_sketch_size(
    spark, tmp_path
):
    stores = [make_store("web", store_type="Web Portal"), make_store("shop")]
    landing_dir = write_tables(
        tmp_path,
        legacy_store_details=stores,
        legacy_dates=[make_sale(1, "2024-1-1 12:00:00")],
    )
    # Customers 0 to 399,999 buy on the web and 300,000 to 899,999 offline. One hot key has 10,000 extra order lines.
    line_id = col("id")
    customer_id = (
        when(line_id < 400_000, line_id)
        .when(line_id < 1_000_000, line_id - 100_000)
        .otherwise(500_000)
    )
    orders_df = spark.range(1_010_000).select(
        line_id.alias("row_index"),
        lit(make_sale_id(1)).alias("date_uuid"),
        when(line_id < 400_000, "web").otherwise("shop").alias("store_code"),
        customer_id.cast("string").alias("user_uuid"),
        *[
            lit(None).cast("string").alias(name)
            for name in ("product_code", "card_number")
        ],
    )
    star = Star.open(spark, landing_dir).with_table("orders_table", orders_df)

    [(_, web_count, offline_count, overlap_count)] = collect_rows(
        estimates.approx_channel_overlap(spark, star)
    )
    assert (
        abs(web_count - 400_000) < 8000
        and abs(offline_count - 600_000) < 12_000
        and abs(overlap_count - 100_000) < 9000
    )
    assert all(
        abs(row[-1] - 900_000) < 27_000
        for row in collect_rows(estimates.approx_customers_by_period(spark, star))
    )
    hot_key_counts = {
        key: row_count
        for _, key, row_count, _ in collect_rows(estimates.approx_hot_keys(spark, star))
    }
    assert (
        hot_key_counts.keys() == {"web", "shop", "500000"}
        and 10_001 <= hot_key_counts["500000"] < 11_000
    )


def test_quantiles_are_observed_values_within_rank_tolerance(spark, large):
    _, exact = run_sql(
        f"""SELECT store_type, list(value ORDER BY value) FROM (
                SELECT store_type, date_uuid, sum(revenue) AS value
                FROM {orders_with_non_null("date_uuid", "store_type", "revenue")} GROUP BY ALL) GROUP BY ALL""",
        large,
    )
    estimated = {
        row[0]: row[1:]
        for row in collect_rows(estimates.approx_sale_value_quantiles(spark, large))
    }
    assert len(estimated) == len(exact)
    for store_type, values in exact:
        count, *quantiles = estimated[store_type]
        tolerance = 0.002 * count + 1
        assert count == len(values)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in values
            assert (
                bisect_left(values, value) + 1 - tolerance
                <= probability * count
                <= bisect_right(values, value) + tolerance
            )


def test_approx_hot_keys_match_exact_counts(spark, awkward):
    _, exact = run_sql(
        """SELECT name, value, count(*) AS uses, sum(count(*)) OVER (PARTITION BY name) AS total
           FROM (UNPIVOT (SELECT store_code, product_code, user_uuid, card_number::VARCHAR AS card_number
                          FROM legacy_orders) ON COLUMNS(*))
           GROUP BY name, value QUALIFY uses * 200 >= total""",
        awkward,
    )
    assert sorted(collect_rows(estimates.approx_hot_keys(spark, awkward))) == sorted(
        exact
    )
