"""Check the generic operators against brute-force results, covering hot keys, ties, nulls and cycles."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from stocklens.functions.dates import add_months, month_starts
from stocklens.functions.quantities import ticks, integer_divide
from stocklens.operators import graphs, joins, ranking
from stocklens.operators.measures import aggregate_by_key
from stocklens.operators.sales import sum_over_windows
from stocklens.operators.timeline import with_nearest_event_days
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    executed_plan,
    make_df,
    collect_sorted_rows,
    settings,
)

MAX_QUANTITY = Decimal("99999999999999.9999")


@pytest.fixture(params=["small", "large"])
def either_size(request, spark):
    with settings(spark, LARGE_DATA_SETTINGS if request.param == "large" else {}):
        yield


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


def max_partition_share(df) -> float:
    partition_sizes = Counter(
        partition_id for partition_id, in df.select(spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_month_arithmetic_handles_month_and_year_boundaries():
    assert add_months(date(2024, 3, 31), -1) == date(2024, 2, 29)
    assert add_months(date(2024, 11, 15), 14) == date(2026, 1, 15)
    assert month_starts(date(2024, 11, 2), date(2025, 1, 1)) == [
        date(2024, 12, 1),
        date(2025, 1, 1),
    ]


def test_quantity_multiplication_and_division_are_exact(spark):
    df = make_df(
        spark,
        [(MAX_QUANTITY, MAX_QUANTITY - Decimal("0.0001"))],
        "a decimal(38,4), b decimal(38,4)",
    )
    product_of_ticks, quotient = df.select(
        ticks("a") * ticks("b"), integer_divide(col("b"), col("a"))
    ).first()
    assert (product_of_ticks, quotient) == ((10**18 - 1) * (10**18 - 2), 0)


def test_window_totals_are_exact_for_extreme_quantities(spark):
    quantities = [MAX_QUANTITY] * 40 + [
        -MAX_QUANTITY,
        Decimal("-0.0001"),
        Decimal("0.9999"),
        None,
    ]
    lines = make_df(
        spark,
        [("k", quantity) for quantity in quantities],
        "code string, quantity_invoiced decimal(18,4)",
    )
    windows = {
        "all": lit(True),
        "returns": col("quantity_invoiced") < 0,
        "none": lit(False),
    }
    expected = (
        "k",
        sum(filter(None, quantities)),
        -MAX_QUANTITY - Decimal("0.0001"),
        None,
    )
    assert collect_sorted_rows(sum_over_windows(lines, windows, key=["code"])) == [
        expected
    ]


def test_aggregate_by_key_merges_sources_without_fan_out(spark):
    stock = make_df(spark, [("a", 1), ("a", 1), (None, 5)], "code string, stock long")
    sales = [
        ("a", date(2025, 1, 1), False),
        ("a", date(2025, 2, 1), True),
        (None, None, False),
        ("b", None, None),
    ]
    merged = aggregate_by_key(
        stock,
        make_df(spark, sales, "code string, sold date, flag boolean"),
        key=["code"],
    )
    assert collect_sorted_rows(merged) == [
        ("a", 2, date(2025, 2, 1), True),
        ("b", None, None, None),
        (None, 5, None, False),
    ]


@pytest.mark.usefixtures("either_size")
def test_lookup_join_does_not_match_null_keys(spark):
    df = make_df(spark, [(1, 10), (1, 20), (2, 30), (None, 40)], "id long, units long")
    lookup_df = make_df(spark, [(1, "one"), (None, "nothing")], "id long, name string")
    joined = joins.lookup_join(df, lookup_df, "id")
    assert collect_sorted_rows(joined, "units", "name") == [
        (10, "one"),
        (20, "one"),
        (30, None),
        (40, None),
    ]
    assert collect_sorted_rows(
        joins.lookup_join(df, lookup_df, "id", "inner"), "units"
    ) == [(10,), (20,)]
    assert collect_sorted_rows(
        aggregate_by_key(
            joins.lookup_join_measures(df, lookup_df, "id", [], "inner"), key=["name"]
        )
    ) == [("one", 30)]
    assert collect_sorted_rows(
        aggregate_by_key(
            joins.lookup_join_measures(df, lookup_df, "id", []), key=["name"]
        )
    ) == [("one", 30), (None, 70)]


def test_lookup_join_uses_aqe_skew_join_with_aggregated_lookup(spark):
    df = spark.range(0, 90_000, 1, 16).select(
        when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key"),
        xxhash64("id").alias("payload"),
    )
    lookup_df = spark.range(90_000).groupBy(col("id").alias("key")).count()
    small_partition_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with settings(spark, LARGE_DATA_SETTINGS | small_partition_conf):
        assert "skew=true" in executed_plan(
            joins.lookup_join(df, lookup_df, "key").agg(
                F.max("payload"), F.sum("count")
            )
        )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_salted_lookup_join_distributes_hot_and_null_keys_without_aqe(spark, how):
    keys = [(n, [0, None, n][n % 3]) for n in range(3000)]
    names = {key: f"name {key}" for key in [*range(1500), None]}
    df = make_df(spark, keys, "id long, key long")
    lookup_df = make_df(spark, names.items(), "key long, name string")
    left_join_rows = [
        (n, key, None if key is None else names.get(key)) for n, key in keys
    ]
    matched_rows = [row for row in left_join_rows if row[2]]
    expected = {
        "left": left_join_rows,
        "inner": matched_rows,
        "left_semi": [row[:2] for row in matched_rows],
    }
    with settings(
        spark,
        LARGE_DATA_SETTINGS
        | {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"},
    ):
        joined = joins.salted_lookup_join(df, lookup_df, "key", how, rows_per_task=40)
        assert_same_rows(collect_sorted_rows(joined), expected[how])
        assert max_partition_share(joined) < 0.15
        assert max_partition_share(joins.lookup_join(df, lookup_df, "key", how)) > 0.33


@pytest.mark.usefixtures("as_if_large")
def test_salted_lookup_join_is_correct_with_inaccurate_key_counts(spark):
    df = make_df(spark, [(n, n % 3) for n in range(90)], "id long, key long")
    lookup_df = make_df(spark, [(0, "a"), (0, "b"), (1, "c")], "key long, name string")
    wrong_counts = make_df(
        spark, [(0, 10**9), (2, 10**6), (7, 10**6)], "key long, rows long"
    )
    assert collect_sorted_rows(
        joins.salted_lookup_join(df, lookup_df, "key", counts=wrong_counts)
    ) == collect_sorted_rows(joins.lookup_join(df, lookup_df, "key"))


def test_skewed_left_join_distributes_highly_compressed_duplicates(spark, tmp_path):
    make_df(spark, [(0, "copy")] * 20_000, "k int, v string").write.parquet(
        str(tmp_path / "repeats")
    )
    duplicates_df = spark.read.parquet(str(tmp_path / "repeats"))
    joined = joins.skewed_left_join(
        make_df(spark, [(0,)], "k int"), duplicates_df, ["k"], rows_per_task=100
    )
    assert joined.count() == 20_000
    assert max_partition_share(joined) < 0.3


@pytest.mark.usefixtures("as_if_large")
def test_skewed_left_join_distributes_hot_key_and_preserves_all_rows(spark):
    left_rows = [(key,) for key in [*range(60), None]]
    right_rows = (
        [(0, "copy")] * 2000
        + [(key, f"v{key}") for key in range(1, 50)]
        + [(None, "stray")] * 200
    )
    left_df = make_df(spark, left_rows, "k int")
    right_df = make_df(spark, right_rows, "k int, v string")
    joined = joins.skewed_left_join(left_df, right_df, ["k"], rows_per_task=50)
    assert_same_rows(
        collect_sorted_rows(joined, "k", "v"),
        right_rows[:-200] + [(key, None) for key in [*range(50, 60), None]],
    )
    assert max_partition_share(joined) < 0.3


def test_repeat_rows_distributes_large_count_across_partitions(spark):
    counts = {"none": 0, "one": 1, "eight": 8, "nine": 9, "even": 100, "mass": 4001}
    repeated = joins.repeat_rows(
        make_df(spark, counts.items(), "name string, n long"), "n", rows_per_task=50
    )
    assert Counter(row.name for row in repeated.collect()) == Counter(counts)
    assert max_partition_share(repeated) < 0.3


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize("within", [None, "branch"])
def test_row_numbers_follow_sort_order_across_partitions(spark, within):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 6 + ["a", "z"]), rng.choice([7, rng.randrange(500)]))
        for _ in range(3000)
    ]
    rows.append(("single", 1))
    unsorted_df = make_df(spark, rows, "branch string, value int").repartition(7)

    expected, counters = [], Counter()
    for branch, value in sorted(rows, key=lambda row: (-row[1], row[0])):
        counters[within and branch] += 1
        expected.append((branch, value, counters[within and branch]))
    result = ranking.with_row_number(
        unsorted_df, "number", [desc("value"), asc("branch")], within
    )
    assert_same_rows(result.collect(), expected)


@pytest.mark.usefixtures("either_size")
def test_running_totals_accumulate_across_partitions(spark):
    values = random.Random(2).sample(range(10**6), 2000)
    result = ranking.with_running_total(
        make_df(spark, zip(values), "value long"), "value", [asc("value")]
    )
    values.sort()
    assert collect_sorted_rows(result) == list(
        zip(values, range(1, 2001), accumulate(values), [sum(values)] * 2000)
    )


def test_quantiles_match_nearest_rank_method(spark):
    rng = random.Random(3)
    groups = {
        size: sorted(rng.randrange(8) for _ in range(size))
        for size in (1, 2, 3, 10, 11, 30, 101)
    }
    counts = [
        (size, *value_count)
        for size, values in groups.items()
        for value_count in Counter(values).items()
    ]
    quantiles = {"p10": Fraction(1, 10), "p50": Fraction(1, 2), "p100": Fraction(1)}
    result = ranking.quantiles_from_counts(
        make_df(spark, counts, "g int, v int, count long"), ["g"], "v", quantiles
    )
    assert collect_sorted_rows(result) == [
        (size, *(values[math.ceil(q * size) - 1] for q in quantiles.values()))
        for size, values in groups.items()
    ]


def test_nearest_event_days_match_linear_search(spark):
    rng = random.Random(4)

    def make_random_row() -> tuple:
        ts = datetime(2025, 3, 1) + timedelta(hours=8 * rng.randrange(90))
        return rng.choice(["a", "a", "b", None]), rng.choice([ts] * 9 + [None])

    rows = [make_random_row() for _ in range(300)] + [("c", datetime(2025, 3, 1))]
    events = [make_random_row() for _ in range(50)]

    def find_nearest_event_days(key: str | None, ts: datetime | None) -> tuple:
        event_times = [
            time
            for event_key, time in events
            if key and ts and time and event_key == key
        ]
        earlier_dates = [time.date() for time in event_times if time.date() < ts.date()]
        return max(earlier_dates, default=None), min(
            (time.date() for time in event_times if time >= ts), default=None
        )

    df, events_df = (
        make_df(spark, data, "key string, at timestamp_ntz") for data in (rows, events)
    )
    result = with_nearest_event_days(df, "at", events_df, "at", ["key"])
    assert_same_rows(
        result.collect(), [(*row, *find_nearest_event_days(*row)) for row in rows]
    )


def make_cyclic_links() -> dict[int, int]:
    """Build a successor map with a long chain, a hub, cycles of varying length with incoming tails, and random edges."""
    rng = random.Random(5)
    links = {node: node - 1 for node in range(1, 140)} | dict.fromkeys(
        range(200, 300), 70
    )
    for start, length in [(300, 1), (310, 2), (320, 8), (340, 13)]:
        links |= {
            start + step: start + (step + 1) % length for step in range(length)
        } | {-start: start}
    return links | {node: rng.randrange(400, 520) for node in range(400, 500)}


def follow_links(links: dict[int, int], node: int) -> list[int]:
    path = [node]
    while path[-1] in links and links[path[-1]] not in path:
        path.append(links[path[-1]])
    return path


@pytest.mark.usefixtures("either_size")
def test_chain_ends_match_sequential_traversal(spark):
    links = make_cyclic_links()
    paths = [follow_links(links, node) for node in links]
    expected = [
        (path[0], path[-1], len(path) - 1) for path in paths if path[-1] not in links
    ]
    assert_same_rows(
        graphs.resolve_chain_ends(
            make_df(spark, links.items(), "node long, target long")
        ).collect(),
        expected,
    )


def test_cycle_nodes_match_sequential_traversal(spark):
    links = make_cyclic_links()
    expected = [
        (node, min(follow_links(links, node)))
        for node in links
        if links.get(follow_links(links, node)[-1]) == node
    ]
    assert expected
    assert_same_rows(
        graphs.find_cycle_nodes(
            make_df(spark, links.items(), "node long, target long")
        ).collect(),
        expected,
    )


def test_connected_components_match_naive_union_find(spark):
    rng = random.Random(6)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, spoke) for spoke in range(300, 400)),
        (7000, 7000),
    ]
    edges += [(rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(90)]

    components: dict[int, set[int]] = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    assert_same_rows(
        graphs.connected_components(
            make_df(spark, edges, "node long, other long")
        ).collect(),
        expected,
    )


def test_shortest_paths_match_floyd_warshall(spark):
    rng = random.Random(7)
    nodes = range(25)
    edges = {tuple(rng.sample(nodes, 2)): rng.randrange(2, 12) for _ in range(30)} | {
        (n, n + 1): 1 for n in range(20)
    }

    shortest = {pair: (cost, 1) for pair, cost in edges.items()}
    for via, origin, destination in product(nodes, repeat=3):
        if (
            origin != destination
            and (origin, via) in shortest
            and (via, destination) in shortest
        ):
            candidate = tuple(
                map(sum, zip(shortest[origin, via], shortest[via, destination]))
            )
            shortest[origin, destination] = min(
                candidate, shortest.get((origin, destination), candidate)
            )
    edges_df = make_df(
        spark,
        [(*pair, cost) for pair, cost in edges.items()],
        "origin int, destination int, cost long",
    )
    assert_same_rows(
        graphs.shortest_paths(edges_df).collect(),
        [(*pair, *path) for pair, path in shortest.items()],
    )
