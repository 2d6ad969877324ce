"""Test distributed operators against brute-force results on random data with skewed keys, nulls and ties."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import accumulate, combinations, groupby, pairwise, permutations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from tests.comparing import (
    assert_same_rows,
    get_final_plan,
    create_dataframe,
    collect_rows,
)
from tillstar.operators import joins
from tillstar.operators.baskets import Baskets
from tillstar.operators.components import connected_components
from tillstar.operators.gaps import compute_gap_statistics
from tillstar.operators.history import build_scd2_history
from tillstar.operators.itemsets import find_frequent_itemsets
from tillstar.operators.latest import get_latest_per_key
from tillstar.operators.ordering import OrderedRows, with_rank, with_row_index
from tillstar.operators.pagerank import co_occurrence_pagerank
from tillstar.operators.rows import explode_range, drop_columns
from tillstar.operators.sessions import merge_into_sessions
from tillstar.operators.similar_text import find_similar_pairs

pytestmark = pytest.mark.usefixtures("many_partitions")

START = datetime(2021, 1, 30)


@pytest.fixture
def chance() -> random.Random:
    return random.Random(11)


def random_skewed_key(chance: random.Random) -> str:
    return "hot" if chance.random() < 0.6 else f"key{chance.randrange(30)}"


def timestamp_at(seconds: int) -> datetime:
    return START + timedelta(seconds=seconds)


def group_by_key(rows: list[tuple]) -> dict:
    groups = defaultdict(list)
    for key, *rest in rows:
        groups[key].append(tuple(rest))
    return {key: sorted(group, key=lambda row: row[0]) for key, group in groups.items()}


def test_latest_per_key_preserves_null_values(spark):
    df = create_dataframe(
        spark,
        [("a", 1, "old"), ("a", 2, None), ("b", 0, "only")],
        "key string, row_index int, value string",
    )
    assert_same_rows(
        collect_rows(get_latest_per_key(df, ["key"])),
        [("a", 2, None), ("b", 0, "only")],
    )


@pytest.mark.parametrize("partitions", [1, 5])
def test_latest_per_key_breaks_ties_by_value(spark, partitions):
    tied_rows = [("a", None, value, -value) for value in (3, 9, 4, 1)]
    df = create_dataframe(
        spark, tied_rows, "key string, row_index long, value int, other int"
    ).repartition(partitions)
    assert collect_rows(get_latest_per_key(df, ["key"])) == [("a", None, 9, -9)]


def test_lag_and_running_totals_span_partitions(spark, chance):
    rows = [
        (
            chance.choice([None, random_skewed_key(chance)]),
            seq,
            chance.choice([None, 1, 2]),
            chance.randint(-5, 5),
        )
        for seq in range(600)
    ]
    ordered = OrderedRows.of(
        create_dataframe(spark, rows, "key string, turn int, value int, amount int"),
        ["turn"],
        ["key"],
    )
    result_df = (
        ordered.with_previous(["value"])
        .with_running_totals({"total": col("amount")})
        .rows
    )

    expected = []
    for key, group in group_by_key(rows).items():
        previous = [None] + [{"value": value} for _, value, _ in group[:-1]]
        totals = accumulate(amount for *_, amount in group)
        expected += [
            (key, *row, prev, total)
            for row, prev, total in zip(group, previous, totals, strict=True)
        ]
    assert_same_rows(collect_rows(result_df), expected)


def test_ordered_rows_splits_hot_key_across_partitions(spark):
    df = spark.range(8000).withColumn("key", lit("hot"))
    result_df = OrderedRows.of(df, ["id"], ["key"]).with_previous(["id"]).rows
    partition_counts_df = result_df.groupBy(spark_partition_id()).agg(
        F.count("previous")
    )
    assert max(count for _, count in collect_rows(partition_counts_df)) < 2000


def test_row_index_is_added_only_when_missing(spark):
    letters_df = create_dataframe(
        spark, [(letter,) for letter in "dbca"], "letter string"
    )
    indexed_df = with_row_index(letters_df, ["letter"])
    assert sorted(collect_rows(indexed_df)) == list(enumerate("abcd"))
    assert with_row_index(indexed_df, [desc("letter")]) is indexed_df


@pytest.mark.parametrize("size", [0, 1, 700])
def test_row_index_is_contiguous_across_partitions_without_extra_shuffle(
    spark, chance, size
):
    values = [chance.choice([None, 7, 7, chance.randrange(1000)]) for _ in range(size)]
    indexed_df = with_row_index(
        create_dataframe(spark, list(zip(values)), "value int").repartition(5),
        [desc("value")],
    )
    expected = sorted(values, key=lambda value: 1 if value is None else -value)
    assert sorted(collect_rows(indexed_df)) == list(enumerate(expected))
    assert "Exchange shufflepartitionidpassthrough" not in get_final_plan(indexed_df)


def test_tied_values_share_rank(spark, chance):
    rows = [
        (chance.choice([None, "a", "a"]), chance.choice([None, *range(40)]))
        for _ in range(200)
    ]
    expected = [
        (
            key,
            value,
            (
                None
                if value is None
                else 1 + sum(k == key and v is not None and v > value for k, v in rows)
            ),
        )
        for key, value in rows
    ]
    assert_same_rows(
        collect_rows(
            with_rank(
                create_dataframe(spark, rows, "key string, value int"),
                "value",
                ["key"],
                "rank",
            )
        ),
        expected,
    )


def test_scd2_history_merges_consecutive_equal_values(spark, chance):
    rows = [
        (
            random_skewed_key(chance),
            seq,
            timestamp_at(seq // 3),
            chance.choice([None, "a", "a", "a", "b"]),
        )
        for seq in range(500)
    ]
    expected = []
    for key, group in group_by_key(rows).items():
        runs = [
            (value, [time for _, time, _ in run])
            for value, run in groupby(group, lambda row: row[2])
        ]
        ends = [times[0] for _, times in runs[1:]] + [None]
        for version, ((value, times), end) in enumerate(
            zip(runs, ends, strict=True), 1
        ):
            expected.append((key, version, value, times[0], end, len(times)))
    observations_df = create_dataframe(
        spark, rows, "key string, turn int, time timestamp_ntz, value string"
    )
    assert_same_rows(
        collect_rows(
            build_scd2_history(observations_df, "key", ["value"], "time", ["turn"])
        ),
        expected,
    )


@pytest.mark.parametrize(
    "unit", [1, 86_400, 400_000], ids=["seconds", "days", "pauses of over a month"]
)
def test_sessions_merge_point_events_and_intervals(spark, chance, unit):
    starts = [5 * unit * chance.randrange(900) for _ in range(500)]
    rows = [
        (
            random_skewed_key(chance),
            timestamp_at(start),
            timestamp_at(start + chance.choice([0, 0, 0, 45 * unit])),
            1,
        )
        for start in starts
    ]
    expected = []
    for key, group in group_by_key(rows).items():
        sessions = []
        for start, end, _ in group:
            if sessions and start - sessions[-1][1] <= timedelta(seconds=10 * unit):
                session_start, session_end, count = sessions.pop()
                sessions.append((session_start, max(session_end, end), count + 1))
            else:
                sessions.append((start, end, 1))
        expected += [(key, *session) for session in sessions]
    intervals_df = create_dataframe(
        spark, rows, "key string, start timestamp_ntz, end timestamp_ntz, count int"
    )
    assert_same_rows(
        collect_rows(
            merge_into_sessions(
                intervals_df, "key", "start", "end", ["count"], 10 * unit
            )
        ),
        expected,
    )


def test_gap_statistics_span_months_and_count_simultaneous_sales(spark, chance):
    rows = [
        (random_skewed_key(chance), timestamp_at(40_000 * chance.randrange(400)))
        for _ in range(300)
    ] + [("once", START)]
    expected = []
    for key, group in group_by_key(rows).items():
        gaps = [
            (later - earlier).total_seconds()
            for (earlier,), (later,) in pairwise(group)
        ]
        stats = (
            (statistics.mean(gaps), statistics.median(gaps), int(max(gaps)))
            if gaps
            else (None,) * 3
        )
        expected.append((key, len(group), *stats))
    assert_same_rows(
        collect_rows(
            compute_gap_statistics(
                create_dataframe(spark, rows, "key string, sale_time timestamp_ntz"),
                "key",
            )
        ),
        expected,
    )


def test_as_of_join_returns_one_row_per_event(spark, chance):
    starts = {
        (random_skewed_key(chance), timestamp_at(chance.randrange(100, 400)))
        for _ in range(150)
    }
    periods = [
        (key, start, end)
        for key, group in group_by_key(sorted(starts)).items()
        for (start,), (end,) in pairwise([*group, (None,)])
    ]
    events = [
        (random_skewed_key(chance), timestamp_at(chance.randrange(500)))
        for _ in range(400)
    ] + [(None, START), ("hot", None)]

    def get_effective_period(key, time):
        candidates = [
            (start, end)
            for period_key, start, end in periods
            if period_key == key and time and start <= time
        ]
        return max(candidates, default=(None, None))

    joined_df = joins.as_of_join(
        create_dataframe(spark, events, "key string, time timestamp_ntz"),
        create_dataframe(
            spark,
            periods,
            "key string, valid_from timestamp_ntz, valid_to timestamp_ntz",
        ),
        "key",
        "time",
    )
    assert_same_rows(
        collect_rows(joined_df),
        [(*event, *get_effective_period(*event)) for event in events],
    )


def test_tiled_join_splits_hot_key_across_partitions(spark):
    def create_input_df(name: str, num_rows: int):
        return (
            spark.range(num_rows)
            .toDF(name)
            .withColumns({"key": lit(0), "lefts": lit(1500), "rights": lit(2000)})
        )

    pairs_df = joins.tiled_join(
        create_input_df("left", 1500),
        create_input_df("right", 2000),
        ["key"],
        "lefts",
        "rights",
    )
    partition_stats = collect_rows(
        pairs_df.groupBy(spark_partition_id()).agg(
            F.count("*"), F.sum(col("left") * col("right"))
        )
    )
    assert sum(product_sum for *_, product_sum in partition_stats) == sum(
        range(1500)
    ) * sum(range(2000))
    assert sum(count for _, count, _ in partition_stats) == 1500 * 2000
    assert max(count for _, count, _ in partition_stats) < 1500 * 2000 / 3


def test_explode_range_spans_multiple_blocks(spark):
    counts_df = create_dataframe(
        spark, [(0,), (1,), (-2,), (None,), (20_001,)], "count bigint"
    )
    assert sorted(collect_rows(explode_range(counts_df, "count", "number"))) == [
        (1, 0),
        *[(20_001, n) for n in range(20_001)],
    ]


def test_drop_columns_raises_on_missing_required_column(spark):
    with pytest.raises(ValueError, match="lacks required columns: first_nam"):
        drop_columns(spark.range(1), ["first_nam"], must_exist=True)


def test_connected_components_on_chain_star_and_random_graphs(spark, chance):
    chain = chance.sample(range(200), 200)
    edges = [*pairwise(chain), *[(399, leaf) for leaf in range(200, 399)], (900, 900)]
    edges += [
        (chance.randrange(400, 500), chance.randrange(400, 500)) for _ in range(60)
    ]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        components |= dict.fromkeys(merged := components[src] | components[dst], merged)
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    assert_same_rows(
        collect_rows(
            connected_components(create_dataframe(spark, edges, "node int, other int"))
        ),
        expected,
    )


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [row]
        for column, right_char in enumerate(right):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[column + 1] + 1,
                    prev_costs[column] + (left_char != right_char),
                )
            )
    return costs[-1]


@pytest.mark.parametrize(("max_edits", "crowded"), [(2, 2), (1, 4), (2, 1000)])
def test_similar_pairs_blocking_has_no_false_negatives(
    spark, chance, max_edits, crowded
):
    def generate_text() -> str:
        return chance.choice(["", "ann "]) + "".join(
            chance.choices("abé𝔘", k=chance.randrange(7))
        )

    rows = [
        (row_id, chance.choice([0, 0, 0, 1]), generate_text()) for row_id in range(250)
    ]
    expected = [
        (left_id, right_id, left_group, edits)
        for (left_id, left_group, left_text), (
            right_id,
            right_group,
            right_text,
        ) in combinations(rows, 2)
        if left_group == right_group
        and (edits := edit_distance(left_text, right_text)) <= max_edits
    ]
    pairs_df = find_similar_pairs(
        create_dataframe(spark, rows, "id int, group int, text string"),
        max_edits,
        crowded,
    )
    assert_same_rows(collect_rows(pairs_df), expected)


@pytest.fixture(params=[0, 4, 40], ids=["all small", "a few large", "many large"])
def shopping(request, spark, chance) -> tuple[list[set], Baskets]:
    """Generate small baskets plus a varying number of large ones that include items absent from the small baskets."""
    basket_items = [
        set(chance.choices(range(14), k=chance.randint(1, 5))) for _ in range(150)
    ] + [{99}]
    basket_items += [
        set(chance.sample(range(8, 30), chance.randint(11, 16)))
        for _ in range(request.param)
    ]
    rows = [
        (basket_id, item)
        for basket_id, items in enumerate(basket_items)
        for item in items
    ]
    return basket_items, Baskets(
        create_dataframe(spark, rows + rows[:20], "basket int, item int")
    )


def test_frequent_itemsets(shopping):
    basket_items, baskets = shopping
    counts = Counter(
        itemset
        for items in basket_items
        for size in (2, 3, 4)
        for itemset in combinations(sorted(items), size)
    )
    expected = [
        (list(itemset), count) for itemset, count in counts.items() if count >= 3
    ]
    assert baskets.count == len(basket_items)
    assert_same_rows(
        collect_rows(find_frequent_itemsets(baskets, min_baskets=3, max_size=4)),
        expected,
    )


@pytest.mark.parametrize("min_baskets", [1, 2, 5])
def test_item_pairs_respect_minimum_support(spark, chance, min_baskets):
    basket_items = [
        set(chance.choices(range(20), k=chance.randint(1, 9))) for _ in range(40)
    ]
    items_df = create_dataframe(
        spark,
        [(n, item) for n, items in enumerate(basket_items) for item in items],
        "basket int, item int",
    )
    counts = Counter(
        pair for items in basket_items for pair in combinations(sorted(items), 2)
    )
    pairs_df = (
        Baskets(items_df).pairs(min_baskets).select("item_a", "item_b", "pair_baskets")
    )
    assert_same_rows(
        collect_rows(pairs_df),
        [(*pair, count) for pair, count in counts.items() if count >= min_baskets],
    )


def test_pagerank(shopping):
    basket_items, baskets = shopping
    weights = defaultdict(Counter)
    for src, dst in (pair for items in basket_items for pair in permutations(items, 2)):
        weights[src][dst] += 1
    scores = dict.fromkeys(weights, 1 / len(weights))
    for _ in range(3):
        scores = {
            item: 0.15 / len(weights)
            + 0.85
            * sum(scores[n] * neighbors[n] / weights[n].total() for n in neighbors)
            for item, neighbors in weights.items()
        }
    expected = [(item, len(weights[item]), score) for item, score in scores.items()]
    assert_same_rows(
        collect_rows(co_occurrence_pagerank(baskets, iterations=3, damping=0.85)),
        expected,
    )


def test_pagerank_with_items_in_both_small_and_split_baskets(
    spark, chance, monkeypatch
):
    monkeypatch.setattr("tillstar.operators.baskets.SMALL_BASKET", 10)
    monkeypatch.setattr("tillstar.operators.pagerank.LARGEST_IN_BLOCK", 12)
    basket_items = [
        set(chance.sample(range(8, 30), size)) for size in (15, 13, 12, 11, 10)
    ]
    basket_items += [
        set(chance.choices(range(14), k=chance.randint(1, 5))) for _ in range(60)
    ] + [{99}]
    rows = [
        (basket_id, item)
        for basket_id, items in enumerate(basket_items)
        for item in items
    ]
    baskets = Baskets(
        create_dataframe(spark, rows + rows[:15] * 40, "basket int, item int")
    )
    assert baskets.count == len(basket_items)
    test_pagerank((basket_items, baskets))
