"""Test DataFrame operators against brute-force implementations, on inputs with hot keys, ties and nulls."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from celeiro.operators import paging, spatial
from celeiro.operators.components import connected_components
from celeiro.operators.frames import with_optimizer_barrier, materialise
from celeiro.operators.intervals import sum_over_intervals
from celeiro.operators.joins import (
    as_of_join,
    lookup_join,
    salted_join,
    skew_join,
    tiled_join,
    with_group_aggregates,
)
from celeiro.operators.medians import exact_median
from celeiro.operators.paging import (
    Page,
    with_pagination,
    paginate,
    apply_optional_filters,
)
from celeiro.operators.ranking import (
    collect_ranked_list,
    first_per_key,
    mode_per_key,
    add_row_numbers,
    smallest_distinct,
)
from celeiro.operators.similarity import edit_distance_join, jaccard_pairs
from celeiro.operators.spatial import nearest_neighbours, cluster_by_proximity
from celeiro.session import CHECKPOINT_SETTING
from tests.support import assert_same_rows, executed_plan, collect_sorted_rows

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}


def make_skewed_df(spark, num_rows: int):
    """Build a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(0, num_rows, 1, 8).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 997)
    )


def collect_components(node_labels) -> set[frozenset]:
    nodes_by_label = defaultdict(set)
    for node, label in node_labels:
        nodes_by_label[label].add(node)
    return set(map(frozenset, nodes_by_label.values()))


def reference_components(nodes, edges) -> set[frozenset]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, components.values()))


def haversine(a, b) -> float:
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * 6371
        * math.asin(min(1.0, math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term)))
    )


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, start=1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


def test_materialise_writes_to_shared_checkpoint_directory(spark):
    files = materialise(spark.range(3), "test").inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_SETTING) in file for file in files)


def test_optimizer_barrier_prevents_inlining_expression_into_filters(spark):
    parsed_df = with_optimizer_barrier(
        spark.range(9).withColumn("x", F.regexp_extract("id", "[1-5]", 0)), "x"
    )
    plan = (
        parsed_df.filter("x > '1' AND x < '5'")
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert plan.count("regexp_extract") == 1


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_broadcast_and_salted_lookup_joins_return_same_rows(frame, configure, how):
    df = frame(
        [(1, "a"), (1, "a"), (1, "b"), (2, "c"), (None, "d")], "key int, x string"
    )
    lookup_df = frame(
        [(1, "one"), (3, "three"), (None, "none")], "key int, name string"
    )
    expected = collect_sorted_rows(df.join(lookup_df, "key", how))
    assert collect_sorted_rows(lookup_join(df, lookup_df, ["key"], how)) == expected
    configure(NO_BROADCAST)
    salted_df = lookup_join(df, lookup_df, ["key"], how)
    assert collect_sorted_rows(salted_df) == expected
    assert "Broadcast" not in executed_plan(salted_df)


def test_salted_lookup_join_distributes_hot_key_across_partitions(spark, configure):
    configure(
        NO_BROADCAST
        | {"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 16}
    )
    joined_df = lookup_join(
        make_skewed_df(spark, 30_000),
        spark.range(997).toDF("key"),
        ["key"],
        spread_by=["id"],
    )
    assert (
        max(n for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect())
        < 4_000
    )


def test_skew_join_splits_partitions_between_aggregations_on_join_key(spark, configure):
    aqe_settings = {
        "skewJoin.skewedPartitionThresholdInBytes": 1000,
        "advisoryPartitionSizeInBytes": 1000,
    }
    configure(
        NO_BROADCAST
        | {f"spark.sql.adaptive.{key}": value for key, value in aqe_settings.items()}
    )
    configure({"spark.sql.shuffle.partitions": 32})
    df = make_skewed_df(spark, 60_000)
    totals_df = (
        skew_join(df, df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .agg(F.max("id"), F.max("count"))
    )
    assert "skew=true" in executed_plan(totals_df)


def test_group_aggregates_are_added_to_every_row(frame):
    df = frame([("a", 1), ("a", 1), ("b", 5)], "key string, x int")
    totals_df = with_group_aggregates(df, ["key"], total=F.sum("x"))
    assert collect_sorted_rows(totals_df) == [("a", 1, 2), ("a", 1, 2), ("b", 5, 5)]


def test_as_of_join_matches_latest_row_on_or_before_date(frame):
    df = frame([("a", 4), ("a", 5), ("a", 99), ("b", 5)], "key string, day int")
    history_df = frame(
        [("a", 5, 1.0), ("a", 7, None), ("c", 1, 3.0)],
        "key string, since int, price double",
    )
    assert collect_sorted_rows(as_of_join(df, history_df, ["key"], "day", "since")) == [
        ("a", 4, None, None),
        ("a", 5, 5, 1.0),
        ("a", 99, 7, None),
        ("b", 5, None, None),
    ]


def test_first_per_key_keeps_entire_row_and_groups_null_keys(frame):
    df = frame(
        [(None, 2, "x"), (None, 1, "y"), ("k", 4, "z"), ("k", 3, None)],
        "key string, at int, x string",
    )
    assert collect_sorted_rows(first_per_key(df.repartition(3), ["key"], ["at"])) == [
        ("k", 3, None),
        (None, 1, "y"),
    ]


def test_mode_and_ranked_list_skip_nulls_and_break_ties_by_value(frame):
    df = frame(
        [("k", x) for x in ["b", "b", "a", "a", "c", None, None, None]],
        "key string, x string",
    )
    assert collect_sorted_rows(mode_per_key(df, ["key"], "x")) == [("k", "a")]
    assert collect_sorted_rows(
        collect_ranked_list(smallest_distinct(df, ["key"], "x", 2), ["key"], "x")
    ) == [("k", ["a", "b"])]


def test_row_numbers_are_consecutive_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    numbered_df, count = add_row_numbers(
        spark.range(1000).repartition(5), [F.desc("id")], "place"
    )
    assert len(numbered_df.inputFiles()) > 1
    assert count == 1000
    assert collect_sorted_rows(numbered_df) == [
        (value, 1000 - value) for value in range(1000)
    ]


@pytest.mark.parametrize(
    ("asked", "given"),
    [(Page(0, 0), Page(1, 10)), (Page(-3, 500), Page(1, 100)), (Page(), Page(1, 20))],
)
def test_page_arguments_are_normalised_to_valid_range(asked, given):
    assert asked.in_range() == given


@pytest.mark.parametrize("deepest_top_k", [paging.DEEPEST_TOP_K, 0])
def test_pagination_has_no_overlaps_or_gaps(frame, monkeypatch, deepest_top_k):
    monkeypatch.setattr(paging, "DEEPEST_TOP_K", deepest_top_k)
    values = sorted(n % 7 for n in range(43)) + [None, None]
    df = frame(zip(reversed(values)), "x int").repartition(4)
    paged_rows = [
        row
        for page in range(1, 5)
        for row in collect_sorted_rows(paginate(df, Page(page), "place"))
    ]
    assert paged_rows == [
        (row_number, x, 45, (row_number + 19) // 20, 20, 3)
        for row_number, x in enumerate(values, start=1)
    ]
    assert collect_sorted_rows(with_pagination(df, 20, "place")) == [
        (row_number, page, x, 45, 3) for row_number, x, _, page, _, _ in paged_rows
    ]


def test_empty_filters_are_ignored(frame):
    df = frame([("a", 1), ("b", 1), ("b", 2)], "name string, n int")
    assert apply_optional_filters(df, ("name", ""), ("n", 0), ("n", None)).count() == 3
    assert collect_sorted_rows(apply_optional_filters(df, ("name", "b"), ("n", 1))) == [
        ("b", 1)
    ]


def test_medians_are_exact(frame):
    rng = random.Random(2)
    samplers = [
        lambda: rng.choice([1.0, 2.0, 60.0]),
        lambda: 1 + rng.random() / 500,
        lambda: rng.lognormvariate(0, 9),
    ]
    groups = {
        key: [samplers[key % 3]() for _ in range(rng.randint(1, 30))]
        for key in range(90)
    }
    df = frame(
        [(key, x) for key, values in groups.items() for x in values],
        "key int, x double",
    )
    expected = [
        (key, statistics.median(values), len(values)) for key, values in groups.items()
    ]
    assert_same_rows(collect_sorted_rows(exact_median(df, ["key"], "x")), expected)


def test_sum_over_intervals_matches_range_join(frame):
    rng = random.Random(3)
    dates = [dt.date(2024, 1, 1) + dt.timedelta(offset) for offset in range(40)]
    daily_rows = [
        (key, day, rng.choice([None, 0.1, 2.5, -1.0]))
        for key in "ab"
        for day in rng.sample(dates[5:35], 20)
    ]
    intervals = {
        (rng.choice("abc"), *sorted(rng.choices(dates, k=2))) for _ in range(150)
    }
    intervals.add(("a", dates[9], dt.date(2124, 1, 1)))
    expected = []
    for key, start, end in intervals:
        values = [
            x
            for row_key, day, x in daily_rows
            if row_key == key and start <= day <= end and x is not None
        ]
        expected.append((key, start, end, math.fsum(values) if values else None))
    intervals_df = frame(intervals, "key string, first date, last date")
    daily_df = frame(daily_rows, "key string, day date, x double")
    assert_same_rows(
        collect_sorted_rows(
            sum_over_intervals(intervals_df, daily_df, ["key"], "day", "first", "last")
        ),
        expected,
    )


def test_connected_components_on_long_chain_star_and_random_edges(frame):
    rng = random.Random(4)
    edges = [(n, n + 1) for n in range(600)] + [(1000, n) for n in range(1001, 1400)]
    edges += [tuple(rng.sample(range(2000, 2400), 2)) for _ in range(180)]
    labels_df = connected_components(
        frame([*edges, *edges[:9], (5000, 5000), (1, None)], "a int, b int")
    )
    assert collect_components(labels_df.collect()) == reference_components(
        itertools.chain(*edges), edges
    )


def test_connected_components_is_empty_with_only_self_loops(frame):
    assert connected_components(frame([(1, 1)], "a int, b int")).collect() == []


def make_edge_case_coordinates(
    rng: random.Random, count: int
) -> list[tuple[float, float]]:
    """Generate coordinates covering a dense cluster, sparse points, duplicates, the antimeridian and the poles."""
    samplers = [
        lambda: (rng.gauss(-12, 0.05), rng.gauss(-55, 0.05)),
        lambda: (rng.uniform(-14, -11), rng.uniform(-57, -54)),
        lambda: (rng.uniform(-14, -11), rng.uniform(-57, -54)),
        lambda: (-20.0, -50.0),
        lambda: (rng.uniform(-1, 1), rng.choice([-1, 1]) * rng.uniform(179.5, 180)),
        lambda: (rng.uniform(89.3, 90), rng.uniform(-180, 180)),
        lambda: (rng.uniform(-90, 90), rng.uniform(-180, 180)),
    ]
    return [rng.choice(samplers)() for _ in range(count)] + [
        (90.0, 180.0),
        (-90.0, -180.0),
    ]


@pytest.mark.parametrize(("donor_count", "leaf_size"), [(400, 8), (0, 64)])
def test_nearest_neighbours_are_exact(frame, donor_count, leaf_size):
    rng = random.Random(5)
    targets = make_edge_case_coordinates(rng, 120)
    donors = make_edge_case_coordinates(rng, donor_count)
    expected = []
    for target_id, target_point in enumerate(targets):
        ranked = sorted(
            (haversine(target_point, donor_point), donor_id)
            for donor_id, donor_point in enumerate(donors)
        )
        expected += [
            (target_id, rank, donor_id, km)
            for rank, (km, donor_id) in enumerate(ranked[:3], start=1)
        ]
    targets_df, donors_df = (
        frame(
            [(key, *point) for key, point in enumerate(points)],
            "key int, latitude double, longitude double",
        )
        for points in (targets, donors)
    )
    assert_same_rows(
        collect_sorted_rows(
            nearest_neighbours(targets_df, donors_df, "key", 3, leaf_size)
        ),
        expected,
    )


def test_nearest_neighbours_breaks_distance_ties_by_key(frame):
    schema = "key string, latitude double, longitude double"
    donors_df = frame([("b", -10.0, -50.1), ("a", -10.0, -50.3)], schema)
    assert collect_sorted_rows(
        nearest_neighbours(frame([("t", -10.0, -50.2)], schema), donors_df, "key", 1),
        "donor",
    ) == [("a",)]


def test_proximity_clusters_are_exact(frame):
    points = make_edge_case_coordinates(random.Random(6), 900)
    edges = [
        (a, b)
        for a, b in itertools.combinations(range(len(points)), 2)
        if a % 2 == b % 2 and haversine(points[a], points[b]) <= 30
    ]
    df = frame(
        [(key, key % 2, *point) for key, point in enumerate(points)],
        "key int, crop int, latitude double, longitude double",
    )
    clusters_df = cluster_by_proximity(df, ["crop"], 30).select("key", "cluster")
    assert collect_components(clusters_df.collect()) == reference_components(
        range(len(points)), edges
    )


@pytest.mark.parametrize("limit", [1, 2])
def test_edit_distance_join_matches_brute_force(frame, limit):
    rng = random.Random(7)

    def add_typos(word: str) -> str:
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(word))
            word = (
                word[:pos]
                + rng.choice(["", "a", "ç", "🌽"])
                + word[pos + rng.randint(0, 1) :]
            )
        return word

    names = sorted(
        {
            "".join(rng.choices("abç", k=rng.choice([0, 1, 2, 3, 5, 8, 13, 24])))
            for _ in range(90)
        }
    )
    variants = {add_typos(name) for name in names for _ in range(3)}
    expected = [
        (1, a, b, distance)
        for a in variants
        for b in names
        if (distance := edit_distance(a, b)) <= limit
    ]
    left_df = frame(
        [(1, word) for word in variants] + [(2, "a"), (1, None)],
        "state int, typed string",
    )
    right_df = frame([(1, name) for name in names], "state int, name string")
    assert_same_rows(
        collect_sorted_rows(
            edit_distance_join(left_df, right_df, ["state"], "typed", "name", limit)
        ),
        expected,
    )


@pytest.mark.parametrize(("threshold", "min_size"), [(0.8, 4), (0.5, 1)])
def test_jaccard_join_matches_brute_force(frame, threshold, min_size):
    rng = random.Random(8)
    base_sets = [
        {0, *rng.sample(range(60), rng.choice([0, 2, 4, 9, 25]))} for _ in range(25)
    ]
    token_sets = [
        rng.choice(base_sets) ^ set(rng.sample(range(70), rng.randint(0, 3)))
        for _ in range(160)
    ]
    expected = [
        (a, b, len(left & right), len(left & right) / len(left | right))
        for (a, left), (b, right) in itertools.combinations(enumerate(token_sets), 2)
        if min(len(left), len(right)) >= min_size
        and len(left & right) / len(left | right) >= threshold
    ]
    df = frame(
        [(item, token) for item, tokens in enumerate(token_sets) for token in tokens]
        * 2,
        "item int, token int",
    )
    assert_same_rows(
        collect_sorted_rows(jaccard_pairs(df, "item", ["token"], threshold, min_size)),
        expected,
    )


def rows_per_task(df) -> list[int]:
    return [count for _, count in df.groupBy(F.spark_partition_id()).count().collect()]


def test_jaccard_pairs_of_identical_sets_are_distributed_across_tasks(spark):
    df = spark.range(3000).withColumn(
        "token", F.explode(F.sequence(F.lit(1), F.lit(5)))
    )
    pairs_df = jaccard_pairs(df, "id", ["token"], 0.8)
    counts = rows_per_task(pairs_df)
    assert sum(counts) == 3000 * 2999 // 2 and max(counts) < sum(counts) / 3
    assert collect_sorted_rows(pairs_df.filter("a = 2997 OR b = 1"), "a", "b") == [
        (0, 1),
        (2997, 2998),
        (2997, 2999),
    ]


def test_comparisons_between_nearby_dense_grid_cells_are_distributed_across_tasks(
    frame, monkeypatch
):
    comparisons_per_task = []

    def spy_tiled_join(left, right, on, left_id, right_id, *args):
        comparisons_per_task.extend(
            rows_per_task(tiled_join(left, right, on, left_id, right_id))
        )
        return tiled_join(left, right, on, left_id, right_id, *args)

    monkeypatch.setattr(spatial, "tiled_join", spy_tiled_join)
    # Two parallel diagonals 30.2 km apart, whose bounding boxes come much closer than that.
    points = [
        (side, 0.192 * side + k / 1e4, 0.192 * side + 0.1 - k / 1e4)
        for side in (0, 1)
        for k in range(1000)
    ]
    clusters_df = cluster_by_proximity(
        frame(points, "side int, latitude double, longitude double"), [], 30
    )
    assert [
        count
        for *_, count in collect_sorted_rows(clusters_df.groupBy("cluster").count())
    ] == [1000, 1000]
    assert (
        sum(comparisons_per_task) > 500_000
        and max(comparisons_per_task) < sum(comparisons_per_task) / 2
    )


def test_salted_join_distributes_hot_key_without_aqe(spark, configure):
    configure(NO_BROADCAST | {"spark.sql.adaptive.enabled": "false"})
    df = spark.range(90_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    key_counts_df = materialise(
        df.groupBy("key").agg(F.count("*").alias("size")), "sizes"
    )
    joined_df = salted_join(df, key_counts_df, ["key"], ["id"], key_counts_df)
    partition_sizes = [
        count
        for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 90_000
    assert max(partition_sizes) < 1.5 * statistics.mean(partition_sizes)


@pytest.mark.parametrize(
    "stated", [[], [(1, 900), (1, 5000), (2, 10**12), (None, 10**12), (7, None)]]
)
def test_salted_join_matches_plain_join_with_inaccurate_size_estimates(
    frame, configure, stated
):
    configure(NO_BROADCAST)
    left_df = frame(
        [(n, [1, 1, 2, 3, None][n % 5]) for n in range(500)], "id long, key long"
    )
    right_df = frame(
        [(1, "a"), (1, "b"), (2, "c"), (4, "d"), (None, "e")], "key long, value string"
    )
    joined_df = salted_join(
        left_df, right_df, ["key"], ["id"], frame(stated, "key long, size long")
    )
    assert sorted(joined_df.collect()) == sorted(
        left_df.join(right_df, "key").collect()
    )
