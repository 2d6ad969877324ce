"""Tests that the models beat simple baselines on held-out data, without leakage from future data."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.comparing import collect_rows, run_sql
from tests.made_up import (
    make_order,
    make_product,
    make_sale,
    make_store,
    make_user,
    write_tables,
)
from tillstar import Star
from tillstar.analytics.sql import CUSTOMER_VALUE, orders_with_non_null
from tillstar.models.categories import predict_product_category
from tillstar.models.demand import forecast_category_demand
from tillstar.models.recommendations import PRIOR_PURCHASES, recommend_products
from tillstar.models.repeat_purchase import predict_repeat_purchase
from tillstar.models.segments import segment_customers


@pytest.fixture(params=["medium", "large"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_forecast_beats_series_mean_baseline(spark, tables):
    _, monthly_sales = run_sql(
        f"""SELECT store_country, category, date_trunc('month', sale_time)::DATE, coalesce(sum(product_quantity), 0)
            FROM {orders_with_non_null("sale_time", "store_country", "category")} GROUP BY ALL""",
        tables,
    )
    actual_units = {row[:3]: row[3] for row in monthly_sales}
    series_means = defaultdict(float)
    for country, category, month, units_sold in monthly_sales:
        if 2015 <= month.year <= 2023:
            series_means[country, category] += units_sold / 108

    forecast = collect_rows(forecast_category_demand(spark, tables))
    assert Counter(row[:2] for row in forecast) == dict.fromkeys(series_means, 12)
    assert all(
        row[3] == actual_units.get(row[:3], 0) and row[4] >= 0 for row in forecast
    )
    assert sum((row[3] - row[4]) ** 2 for row in forecast) < sum(
        (row[3] - series_means[row[:2]]) ** 2 for row in forecast
    )


def squared_distances(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def test_segmentation_cost_is_close_to_best_kmeans_restart(spark, tables):
    rows = sorted(collect_rows(segment_customers(spark, tables)))
    assert [row[:4] for row in rows] == sorted(
        row[:4] for row in run_sql(CUSTOMER_VALUE, tables)[1]
    )
    log_features = np.log1p(
        np.array([row[1:4] for row in rows], dtype=float).clip(min=0)
    )
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    labels = np.array([row[4] for row in rows])

    baseline_costs = []
    for seed in range(10):
        baseline_labels = np.random.default_rng(seed).integers(5, size=len(points))
        for _ in range(50):
            baseline_labels = squared_distances(points, baseline_labels).argmin(axis=1)
        baseline_costs.append(
            squared_distances(points, baseline_labels).min(axis=1).sum()
        )

    distances = squared_distances(points, labels)
    assert set(labels) == set(range(5))
    assert (distances.argmin(axis=1) == labels).mean() >= 0.97
    assert distances[np.arange(len(points)), labels].sum() <= 1.1 * min(baseline_costs)


def area_under_curve(scores: np.ndarray, labels: np.ndarray) -> float:
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def test_repeat_purchase_matches_recency_auc_and_beats_constant_baseline(spark, tables):
    _, customers = run_sql(
        f"""SELECT user_uuid, bool_or(year(sale_time) = 2024),
                   epoch(max(sale_time) FILTER (year(sale_time) < 2024)) AS latest
            FROM {orders_with_non_null("user_uuid", "sale_time")} GROUP BY ALL HAVING latest IS NOT NULL ORDER BY 1""",
        tables,
    )
    rows = sorted(collect_rows(predict_repeat_purchase(spark, tables)))
    assert [row[:2] for row in rows] == [customer[:2] for customer in customers]
    labels = np.array([row[1] for row in rows])
    probabilities = np.array([row[2] for row in rows])
    recency = np.array([customer[2] for customer in customers])
    assert (
        area_under_curve(probabilities, labels)
        >= area_under_curve(recency, labels) - 0.01
    )
    assert ((probabilities - labels) ** 2).mean() < labels.var()


def test_recommendations_match_exact_top_k_and_beat_bestseller_baseline(spark, medium):
    _, purchases = run_sql(
        f"""SELECT DISTINCT user_uuid, product_code, category, year(sale_time) = 2024
            FROM {orders_with_non_null("user_uuid", "sale_time", "category")}
            WHERE product_quantity > 0 AND year(sale_time) <= 2024""",
        medium,
    )
    held_out = {
        (customer, item) for customer, item, _, is_held_out in purchases if is_held_out
    }
    history = [purchase[:3] for purchase in purchases if not purchase[3]]
    category_by_item = {item: category for _, item, category in history}
    item_counts = Counter(item for _, item, _ in history)
    category_counts = Counter(category for *_, category in history)
    items_by_customer = defaultdict(set)
    for customer, item, _ in history:
        items_by_customer[customer].add(item)

    rows = sorted(collect_rows(recommend_products(spark, medium)))
    expected_scores, bestsellers = [], set()
    for customer, items in sorted(items_by_customer.items()):
        customer_category_counts = Counter(category_by_item[item] for item in items)
        affinity = {
            category: customer_category_counts[category] / count
            + PRIOR_PURCHASES / len(history)
            for category, count in category_counts.items()
        }
        candidates = sorted(
            item_counts.keys() - items, key=lambda item: (-item_counts[item], item)
        )
        scores = [
            item_counts[item]
            * affinity[category_by_item[item]]
            / (len(items) + PRIOR_PURCHASES)
            for item in candidates
        ]
        expected_scores += sorted(scores, reverse=True)[:5]
        bestsellers |= {(customer, item) for item in candidates[:5]}

    recommended = {(customer, item) for customer, _, item, _ in rows}
    assert [row[3] for row in rows] == pytest.approx(expected_scores)
    assert len(recommended) == len(rows) and not any(
        item in items_by_customer[customer] for customer, item in recommended
    )
    assert len(recommended & held_out) > len(bestsellers & held_out)
    assert len({item for _, item in recommended}) > len(
        {item for _, item in bestsellers}
    )


def test_recommends_remaining_candidates_when_fewer_than_k(spark, tmp_path):
    orders = [make_order(1, "S", code, 1, user_uuid="keen") for code in "ABC"] + [
        make_order(1, "S", "D", 1, user_uuid="rare")
    ]
    landing_dir = write_tables(
        tmp_path,
        legacy_orders=orders,
        legacy_products=[make_product(code) for code in "ABCDE"],
        legacy_dates=[make_sale(1, "2020-1-1 12:00:00")],
    )
    expected = [("keen", 1, "D"), ("rare", 1, "A"), ("rare", 2, "B"), ("rare", 3, "C")]
    assert (
        sorted(row[:3] for row in collect_rows(recommend_products(spark, landing_dir)))
        == expected
    )


def test_category_predictions_beat_majority_class_baseline(spark, tables):
    held_out = [
        (actual, predicted)
        for _, actual, predicted in collect_rows(
            predict_product_category(spark, tables)
        )
        if actual
    ]
    majority_class_count = max(Counter(actual for actual, _ in held_out).values())
    assert sum(actual != predicted for actual, predicted in held_out) <= 0.4 * (
        len(held_out) - majority_class_count
    )


def test_category_predictions_ignore_case_and_held_out_labels(spark, tmp_path):
    examples = [
        ("Garden RAKE", "toys"),
        ("iron rake", "garden"),
        ("blue kite", "toys"),
        ("red kite", "toys"),
        ("garden rake", "N/A"),
        ("- -", "garden"),
        ("NULL", None),
    ]
    products = [
        make_product("P", product_name=name, category=category)
        for name, category in examples
    ]
    predictions_df = predict_product_category(
        spark, write_tables(tmp_path, legacy_products=products)
    )
    assert sorted(collect_rows(predictions_df)) == [
        (0, "toys", "garden"),
        (4, None, "garden"),
        (5, "garden", "toys"),
    ]


@pytest.mark.parametrize(
    ("model", "hindsight"),
    [
        (forecast_category_demand, "actual_units"),
        (predict_repeat_purchase, "bought_again"),
        (recommend_products, ""),
    ],
)
def test_future_orders_do_not_leak_into_predictions(spark, small, model, hindsight):
    star = Star.open(spark, small)
    train_star = star.with_table(
        "dim_date_times",
        star.table("dim_date_times").filter(col("sale_year") != "2024"),
    )
    assert sorted(collect_rows(model(spark, star).drop(hindsight))) == sorted(
        collect_rows(model(spark, train_star).drop(hindsight))
    )


@pytest.mark.parametrize(
    ("model", "rows"),
    [
        (forecast_category_demand, 12),
        (segment_customers, 1),
        (predict_repeat_purchase, 1),
        (recommend_products, 0),
        (predict_product_category, 1),
    ],
)
def test_models_handle_single_order_and_empty_input(
    spark, tmp_path, empty, model, rows
):
    landing_dir = write_tables(
        tmp_path,
        legacy_orders=[make_order(1, "S", "P", 1, user_uuid="only")],
        legacy_users=[make_user(user_uuid="only")],
        legacy_store_details=[make_store("S")],
        legacy_products=[make_product("P")],
        legacy_dates=[make_sale(1, "2020-1-1 12:00:00")],
    )
    assert len(collect_rows(model(spark, landing_dir))) == rows
    assert collect_rows(model(spark, empty)) == []
