"""Compare distributed operators with brute force, using settings that trigger rare code paths."""

import datetime
import itertools
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelrank.operators.batches import split_by_time
from reelrank.operators.cooccurrence import (
    symmetrise_pairs,
    compute_cooccurrences,
    find_nearest_neighbours,
)
from reelrank.operators.graphs import find_connected_components, compute_k_core_degrees
from reelrank.operators.joins import (
    as_of_join,
    broadcast_if_small,
    skew_join,
    generate_tiled_pairs,
)
from reelrank.operators.ranking import with_row_number, with_running_total
from reelrank.operators.totals import count_by
from reelrank.operators.voting import (
    top_n_by_votes,
    build_chart_ballots,
    build_neighbour_ballots,
)
from reelrank.plans.network import liked_sets
from tests.support import assert_rows_equal, get_final_plan, table, task_totals, utc

LINKS_SCHEMA = "user_id string, item_id string, value int"


def make_links(spark, baskets):
    """Build user-item links from item-to-value dicts, using each dict's index as the user ID."""
    rows = [
        (str(user), *entry)
        for user, basket in enumerate(baskets)
        for entry in basket.items()
    ]
    return spark.createDataFrame(rows, LINKS_SCHEMA)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_splits_hot_key_between_aggregations_on_join_key(
    spark, settings, how
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    key = F.when(F.col("id") % 10 > 0, 0).otherwise(F.col("id")).alias("key")
    df = spark.range(100_000, numPartitions=8).select(
        key, F.xxhash64("id").alias("value")
    )
    key_counts = df.groupBy("key").count().filter("key < 50000")

    def aggregate_by_key(joined):
        return joined.groupBy("key").agg(F.max("value"), F.max(joined.columns[-1]))

    actual = aggregate_by_key(skew_join(df, key_counts, "key", how))
    assert "skew=true" in get_final_plan(actual)
    assert sorted(actual.collect()) == sorted(
        aggregate_by_key(df.join(key_counts, "key", how)).collect()
    )


@pytest.mark.parametrize(
    "measured_bytes, is_broadcast", [(1 << 10, True), (1 << 30, False)]
)
def test_broadcasts_only_small_tables(spark, as_if_large, measured_bytes, is_broadcast):
    joined = skew_join(
        spark.range(100), broadcast_if_small(spark.range(9), measured_bytes), "id"
    )
    assert ("Broadcast" in get_final_plan(joined)) == is_broadcast


def test_running_total_matches_window_sum(spark, as_if_large):
    group = F.expr(
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 7 > 1 THEN string(id % 7) END"
    )
    df = spark.range(3000).select(
        group.alias("group"), "id", (F.col("id") % 5).alias("amount")
    )
    window = Window.partitionBy("group").orderBy(F.desc("id"))
    assert_rows_equal(
        with_running_total(df, ["group"], [F.desc("id")], F.col("amount"), "total"),
        df.withColumn("total", F.sum("amount").over(window)),
    )


def test_global_row_number_avoids_single_partition(spark, as_if_large):
    numbered = with_row_number(
        spark.range(1000).select(F.col("id").cast("string")), [], ["id"], "no"
    )
    assert "SinglePartition" not in get_final_plan(numbered)
    assert_rows_equal(
        numbered,
        [
            (id_, row_num)
            for row_num, id_ in enumerate(sorted(map(str, range(1000))), 1)
        ],
    )


@pytest.mark.parametrize("slice_seconds", [1, 600, 10**9])
def test_as_of_join(spark, slice_seconds):
    rng = random.Random(1)

    def sample_key_and_time():
        key = rng.choice("aaabc")
        minutes = rng.randrange(200)
        return key, utc(1969, 12, 31, 23) + datetime.timedelta(minutes=minutes)

    events = [sample_key_and_time() for _ in range(400)] + [
        ("never updated", utc(1970, 1, 1))
    ]
    versions = {sample_key_and_time(): value for value in range(30)}

    def get_value_as_of(key, time):
        prior_versions = [
            version for version in versions if version[0] == key and version[1] <= time
        ]
        return versions[max(prior_versions)] if prior_versions else None

    joined = as_of_join(
        spark.createDataFrame(events, "key string, time timestamp"),
        spark.createDataFrame(
            [(*version, value) for version, value in versions.items()],
            ["key", "time", "value"],
        ),
        "key",
        "time",
        "value",
        slice_seconds,
    )
    assert_rows_equal(joined, [(*event, get_value_as_of(*event)) for event in events])


@pytest.mark.parametrize("tile_size", [3, 1000])
def test_tiled_pairs_lists_each_pair_once(spark, tile_size):
    groups = {"large": range(20), "pair": [7, 30], "single": [40]}
    df = spark.createDataFrame(
        [(g, n) for g in groups for n in groups[g]], "group string, n int"
    )
    expected = [
        pair
        for members in groups.values()
        for pair in itertools.combinations(members, 2)
    ]
    assert_rows_equal(generate_tiled_pairs(df, "group", "n", tile_size), expected)


@pytest.mark.parametrize(
    "min_common, heavy_basket, stripes_per_shard, batch_rows",
    [
        (3, 1000, 10**6, 10_000),
        (3, 1000, 6, 7),
        (3, 8, 10**6, 10_000),
        (5, 8, 10**6, 10_000),
        (5, 8, 6, 7),
        (1, 8, 6, 10_000),
        (2, 1, 6, 50),
    ],
)
def test_cooccurrences(
    spark, settings, min_common, heavy_basket, stripes_per_shard, batch_rows
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows})
    rng = random.Random(2)
    sizes = [40, 35, 25, 20, 20, 12, *(rng.randrange(1, 7) for _ in range(80))]
    baskets = [
        {str(item): rng.randint(1, 5) for item in [0, *rng.sample(range(40), n)]}
        for n in sizes
    ]
    counts, dot_products = Counter(), Counter()
    for basket in baskets:
        for a, b in itertools.permutations(basket, 2):
            counts[a, b] += 1
            dot_products[a, b] += basket[a] * basket[b]

    links = make_links(spark, baskets)
    assert_rows_equal(
        symmetrise_pairs(
            compute_cooccurrences(links, min_common, heavy_basket, stripes_per_shard)
        ),
        [
            (*pair, count, dot_products[pair])
            for pair, count in counts.items()
            if count >= min_common
        ],
    )


@pytest.mark.parametrize(
    "heavy_basket, stripes_per_shard, batch_rows",
    [(1000, 10**6, 9), (8, 10**6, 9), (8, 20, 1000)],
)
def test_nearest_neighbours(
    spark, settings, heavy_basket, stripes_per_shard, batch_rows
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows})
    rng = random.Random(5)
    item_ids = ["", "～", "\U0001f3ac", *map(str, range(57))]
    sizes = [60, 55, 50, 30, *(rng.randrange(1, 8) for _ in range(60))]
    baskets = [
        {item: rng.randint(1, 2) for item in rng.sample(item_ids, n)} for n in sizes
    ]
    item_attrs = {
        item: (rng.choice([1.0, math.sqrt(2)]), rng.random() < 0.8) for item in item_ids
    }

    expected = []
    for item in item_ids:
        neighbours = []
        for other, (norm, is_candidate) in item_attrs.items():
            products = [
                basket[item] * basket[other]
                for basket in baskets
                if {item, other} <= basket.keys()
            ]
            if other != item and is_candidate and len(products) >= 3:
                neighbours.append(
                    (-round(sum(products) / (item_attrs[item][0] * norm), 9), other)
                )
        expected += [
            (item, rank, other)
            for rank, (_, other) in enumerate(sorted(neighbours)[:3], 1)
        ]

    items = [(item, *attrs) for item, attrs in item_attrs.items()]
    items = spark.createDataFrame(items, ["item_id", "norm", "is_candidate"])
    limits = {"heavy_basket": heavy_basket, "stripes_per_shard": stripes_per_shard}
    actual = find_nearest_neighbours(make_links(spark, baskets), items, 3, 3, **limits)
    assert_rows_equal(actual.select("item_id", "position", "partner_id"), expected)


def test_shuffle_scales_linearly_with_movies_shared_by_heavy_users(spark):
    def measure_shuffle(movie_count):
        movies = spark.range(movie_count).selectExpr("string(id) item_id")
        links = movies.selectExpr(
            "explode(sequence(1, 5)) user_id", "item_id", "1 value"
        )
        items = movies.selectExpr("*", "1d norm", "true is_candidate")
        with task_totals(spark) as metrics:
            neighbours = find_nearest_neighbours(
                links, items, 5, 3, heavy_basket=500
            ).collect()
        assert len(neighbours) == 3 * movie_count
        return metrics

    baseline_metrics = measure_shuffle(1000)
    doubled_metrics = measure_shuffle(2000)
    for metric in ("shuffleWriteRecords", "shuffleWriteBytes"):
        assert doubled_metrics[metric] < 2.3 * baseline_metrics[metric]


def test_cooccurrences_avoid_quadratic_cost_for_heavy_user(spark):
    bot_links = spark.range(200_000).select(
        F.lit("bot"), F.col("id").cast("string"), F.lit(2)
    )
    normal_links = spark.createDataFrame(
        [(user, item, 1) for user in "ab" for item in "12"], LINKS_SCHEMA
    )
    assert_rows_equal(
        compute_cooccurrences(normal_links.union(bot_links), 3), [("1", "2", 3, 6)]
    )


@pytest.mark.parametrize(
    "heavy_basket, batch_rows", [(1000, 10_000), (1000, 3), (10, 10_000)]
)
def test_top_n_by_votes(spark, settings, heavy_basket, batch_rows):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows})
    rng = random.Random(6)
    items = ["", "～", "\U0001f3ac", *map(str, range(77))]
    sizes = [80, 78, 40, 11, 10, *(rng.randrange(1, 6) for _ in range(40))]
    baskets = [
        {item: rng.randint(1, 5) for item in rng.sample(items, size)} for size in sizes
    ]
    neighbours = [
        (a, b, rng.randint(1, 3)) for a in items[:50] for b in rng.sample(items[:9], 3)
    ]
    chart = [(item, rank, 0.5 / rank) for rank, item in enumerate(items[9:], 1)]

    expected = []
    for user, basket in enumerate(baskets):
        scores = Counter({item: weight for item, _, weight in chart})
        for item, neighbour, weight in neighbours:
            if basket.get(item, 0) >= 3:
                scores[neighbour] += float(weight)
        top_items = sorted(
            scores.keys() - basket.keys(), key=lambda item: (-scores[item], item)
        )[:5]
        expected += [
            (str(user), rank, item, scores[item])
            for rank, item in enumerate(top_items, 1)
        ]

    links = make_links(spark, baskets)
    users = count_by(links, "user_id", "basket_size")
    neighbours_df = spark.createDataFrame(
        neighbours, ["item_id", "partner_id", "weight"]
    )
    ballots = build_neighbour_ballots(links, neighbours_df, F.col("value") >= 3).union(
        build_chart_ballots(
            users, spark.createDataFrame(chart, ["item_id", "place", "weight"]), 5
        )
    )
    assert_rows_equal(top_n_by_votes(ballots, users, 5, heavy_basket), expected)


def test_connected_components_of_path_and_star_graphs(spark):
    nodes = random.Random(3).sample(range(5000), 700)
    random_path = nodes[:300]
    sorted_path = sorted(nodes[300:600])
    star = nodes[600:]
    links = [
        *itertools.pairwise(random_path),
        *itertools.pairwise(sorted_path),
        *((max(star), node) for node in star if node != max(star)),
    ]
    edges = spark.createDataFrame(
        [(max(link), min(link)) for link in links * 2], ["high", "low"]
    )
    expected = [
        (node, min(component))
        for component in (random_path, sorted_path, star)
        for node in component
    ]
    assert_rows_equal(
        find_connected_components(edges),
        [(node, root) for node, root in expected if node != root],
    )


@pytest.mark.parametrize("min_degree", [2, 3, 9])
def test_k_core_degrees(spark, min_degree):
    rng = random.Random(4)
    neighbours = defaultdict(set)
    for _ in range(130):
        a, b = rng.sample(range(60), 2)
        neighbours[a].add(b)
        neighbours[b].add(a)
    edges = spark.createDataFrame(
        [(a, b) for a in neighbours for b in neighbours[a]], "node int, neighbour int"
    )
    core = set(neighbours)
    while low_degree_nodes := {
        node for node in core if len(neighbours[node] & core) < min_degree
    }:
        core -= low_degree_nodes
    assert_rows_equal(
        compute_k_core_degrees(edges, min_degree),
        [(n, len(neighbours[n] & core)) for n in core],
    )


def test_later_k_core_iterations_skip_pruned_edges(spark):
    leaf_edges = [(0, leaf) for leaf in range(100, 5100)]
    triangle_with_tail = [(0, 2), *itertools.pairwise(range(14))]
    links = spark.createDataFrame(
        leaf_edges + triangle_with_tail, "node int, neighbour int"
    )
    edges = links.union(links.select("neighbour", "node"))
    with task_totals(spark) as metrics:
        core = compute_k_core_degrees(edges, 2)
    assert_rows_equal(core, [(0, 2), (1, 2), (2, 2)])
    # Scanning all edges in each of the 11 iterations would read more than twice this limit.
    assert metrics["inputRecords"] < 6 * edges.count()


def test_liked_sets_extend_only_users_needed_for_larger_itemsets(spark, monkeypatch):
    def extend_spy(fans, candidates, extend=liked_sets._extend):
        input_counts.append(fans.count())
        return extend(fans, candidates)

    input_counts = []
    itemsets = ["abc", "de", "fg", "hi"]
    monkeypatch.setattr(liked_sets, "_extend", extend_spy)
    likes = [
        (f"{itemset}{n}", item, 5, 0)
        for itemset in itemsets
        for item in itemset
        for n in range(3)
    ]
    actual = liked_sets.liked_together_sets(table(spark, "ratings", likes), min_fans=3)
    assert {"".join(row.item_ids) for row in actual.collect()} == {
        "ab",
        "ac",
        "bc",
        *itemsets,
    }
    assert input_counts == [len(likes), 2 * 3]


def test_time_batches_are_ordered_complete_and_get_new_keys_when_input_grows(spark):
    events = spark.range(100).select(
        "id", F.timestamp_micros(F.col("id") % 40 - 5).alias("at")
    )
    batches = split_by_time(events, "at", 4)
    batch_times = [
        [row.id % 40 for row in batch.collect()] for batch in batches.values()
    ]
    assert len(batch_times) == 4 and sum(map(len, batch_times)) == 100
    assert all(
        max(earlier) < min(later) for earlier, later in itertools.pairwise(batch_times)
    )
    assert list(split_by_time(events, "at", 4)) == list(batches)
    assert not split_by_time(events.union(events), "at", 4).keys() & batches.keys()


def test_large_input_is_split_into_more_batches(spark, monkeypatch):
    monkeypatch.setattr("reelrank.operators.batches.ROWS_PER_BATCH", 20)
    events = spark.range(100).select(F.timestamp_micros("id").alias("at"))
    sizes = [batch.count() for batch in split_by_time(events, "at", 2).values()]
    assert len(sizes) == 5 and sum(sizes) == 100
