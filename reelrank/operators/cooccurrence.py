"""Exact co-occurrence counts: the number of users that two movies have in common.

A self-join of the ratings would emit and shuffle every pair of each user's movies, though few
pairs recur. This module uses the stripes pattern instead. Movies are indexed by ascending
popularity, and each user-movie link emits a stripe, keyed by its movie, that lists the user's
higher-indexed movies. Movies are assigned to partitions (the `lane` column), one per task, and the
partition count scales with the stripe volume. Stripes are shuffled in compressed blocks, and only
pairs that can reach the threshold become rows. Two sources of skew are handled explicitly:

* Popular movies have few higher-indexed partners, so their stripes are short. These stripes are
  salted by user.
* Heavy users, whose cost is quadratic in basket size, emit no stripes for a movie with fewer heavy
  raters than the threshold. Any pair of such a movie that reaches the threshold also has a regular
  rater and is found through that user. The heavy users' contributions are then joined onto those
  pairs, so counts stay exact. The rest of a heavy basket is shuffled in slices, once per task, and
  expanded into stripes only after the shuffle.

For any other movie, a single task sees every contribution to its pairs. For nearest-neighbour
queries, that task emits only the pairs that may be in its local top N for either item.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.joins import skew_join
from reelrank.operators.ranking import top_n_per_group, with_row_number
from reelrank.operators.spread import KeyPartitioner, estimate_task_count
from reelrank.operators.stripes import (
    PAIRS_SCHEMA,
    MESSAGES_SCHEMA,
    TIE_SCALE,
    ItemRanges,
    pack_stripes,
    sum_stripes,
)
from reelrank.operators.totals import count_by
from reelrank.scratch import materialize, materialize_with_metrics

# Maximum number of a user's movies held in a single row.
HEAVY_BASKET_THRESHOLD = 2_000
STRIPES_PER_SHARD = 5_000

# Number of partner indices a task holds in memory, and number it expands into pairs per chunk.
PARTNERS_PER_LANE = 16_000_000
PARTNERS_AT_ONCE = 250_000

# Fixed memory overhead of a stripe, measured in partner entries.
_STRIPE_OVERHEAD = 5
_TIERS_PER_DOUBLING = 2

_PAIR_ID_COLUMNS = ("item_id", "partner_id")
_AGGREGATE_COLUMNS = ("common_users", "product_sum")
_ATTRIBUTE_COLUMNS = ("norm", "is_candidate")
_PAIR_KEY = ("item", "partner", "norms", "serves_item", "serves_partner")


def compute_cooccurrences(
    links: DataFrame,
    min_common: int,
    heavy_basket: int = HEAVY_BASKET_THRESHOLD,
    stripes_per_shard: int = STRIPES_PER_SHARD,
) -> DataFrame:
    """Return one row per pair of items with at least `min_common` users in common.

    `links` has one row per `user_id` and `item_id` with an integer `value`, and is read several
    times. The result has `item_id`, `partner_id`, `common_users` and `product_sum`, the dot product
    of the two items' values over their common users. All pairs are oriented by the same global
    item ordering, with rare items first.
    """
    pairs, items = _build_indexed_pairs(
        links, min_common, heavy_basket, stripes_per_shard
    )
    return _join_item_id(_join_item_id(pairs, items, "partner"), items, "item").select(
        *_PAIR_ID_COLUMNS, *_AGGREGATE_COLUMNS
    )


def find_nearest_neighbours(
    links: DataFrame, items: DataFrame, min_common: int, n: int, **limits: int
) -> DataFrame:
    """Return each item's top `n` co-occurring items by `similarity`, then id, with `position`.

    `items` provides a positive `norm` for every `item_id` and an `is_candidate` flag that marks
    eligible partners. A pair's similarity is its `product_sum` divided by the product of its norms.
    The distinct norms are sent to every task. If they derive from integer sums, their count grows
    only with the square root of the number of links.
    """
    nearest = items.select("item_id", *_ATTRIBUTE_COLUMNS), n
    pairs, items = _build_indexed_pairs(links, min_common, nearest=nearest, **limits)
    directions = F.stack(
        F.lit(2), "item", "partner", "serves_item", "partner", "item", "serves_partner"
    )
    directed_pairs = pairs.select(
        directions.alias("item", "partner", "serves"), "norms", *_AGGREGATE_COLUMNS
    )
    similarity = F.col("product_sum") / F.col("norms")
    candidates = _join_item_id(directed_pairs.filter("serves"), items, "partner")
    scored = candidates.withColumn("similarity", similarity)
    order_by = [F.rint(F.col("similarity") * TIE_SCALE).desc(), "partner_id"]
    neighbours = top_n_per_group(scored, ["item"], order_by, n)
    return _join_item_id(neighbours, items, "item").select(
        *_PAIR_ID_COLUMNS, *_AGGREGATE_COLUMNS, "similarity", "position"
    )


def symmetrise_pairs(pairs: DataFrame) -> DataFrame:
    """Return each row twice: unchanged, and with `item_id` and `partner_id` swapped."""
    other_cols = [name for name in pairs.columns if name not in _PAIR_ID_COLUMNS]
    return pairs.select(
        F.stack(F.lit(2), *_PAIR_ID_COLUMNS, *reversed(_PAIR_ID_COLUMNS)).alias(
            *_PAIR_ID_COLUMNS
        ),
        *other_cols,
    )


def _build_indexed_pairs(
    links: DataFrame,
    min_common: int,
    heavy_basket: int = HEAVY_BASKET_THRESHOLD,
    stripes_per_shard: int = STRIPES_PER_SHARD,
    nearest: tuple[DataFrame, int] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return pairs keyed by `item` and `partner` index, and the `item_id` to `item` mapping."""
    basket_size = F.col("size")
    is_heavy = F.col("size") > heavy_basket
    users, metrics = materialize_with_metrics(
        count_by(links, "user_id", "size"),
        "basket-sizes",
        links=F.zeroifnull(F.sum(basket_size)),
        load=F.zeroifnull(
            F.sum(F.when(~is_heavy, basket_size * (basket_size / 2 + _STRIPE_OVERHEAD)))
        ),
        has_heavy_users=F.bool_or(is_heavy),
    )
    links = links.select("user_id", "item_id", "value")
    if metrics.has_heavy_users:
        num_slices = F.ceil(basket_size / heavy_basket).alias("slices")
        heavy_users = materialize(
            users.filter(is_heavy).select("user_id", num_slices), "heavy-users"
        )
        flagged_links = skew_join(links, heavy_users, "user_id", "left")
    else:
        flagged_links = links.withColumn("slices", F.lit(None).cast("long"))
    attributes, n = nearest or (None, None)
    items, item_ranges = _index_items(
        _find_frequent_items(flagged_links, min_common), attributes
    )
    partitioner = KeyPartitioner(links, "item_id", metrics.links)
    indexed_links = partitioner.join(
        flagged_links, items.select("item_id", "item", "reach", "is_shared")
    )

    heavy_links, heavy_load = None, 0
    if metrics.has_heavy_users:
        heavy_links = materialize(
            indexed_links.filter(F.col("slices").isNotNull()), "heavy-links"
        )
        heavy_load = _estimate_slice_load(heavy_links.filter("is_shared"))
    num_partitions = estimate_task_count(
        links.sparkSession, metrics.load + heavy_load, PARTNERS_PER_LANE
    )
    salt = F.pmod(F.xxhash64("user_id"), F.ceil(F.col("reach") / stripes_per_shard))
    partition_id = ((F.col("item") + salt) % num_partitions).cast("int").alias("lane")
    messages = (
        indexed_links.filter(F.col("slices").isNull())
        .repartition(partitioner.tasks, "user_id")
        .select("user_id", "item", "value", "reach", partition_id)
        .mapInArrow(partial(pack_stripes, PARTNERS_AT_ONCE), MESSAGES_SCHEMA)
    )
    if heavy_load:
        basket_slices = _slice_baskets(
            heavy_links.filter("is_shared").select("*", partition_id), num_partitions
        )
        messages = messages.unionByName(basket_slices, allowMissingColumns=True)
    partial_totals = messages.repartitionById(num_partitions, "lane").mapInArrow(
        partial(sum_stripes, min_common, item_ranges, n, PARTNERS_AT_ONCE), PAIRS_SCHEMA
    )
    pairs = _merge_partial_totals(materialize(partial_totals, "pairs"), heavy_links)
    return pairs.filter(F.col("common_users") >= min_common), items


def _join_item_id(pairs: DataFrame, items: DataFrame, index_col: str) -> DataFrame:
    return skew_join(
        pairs,
        items.select("item", "item_id").toDF(index_col, f"{index_col}_id"),
        index_col,
    )


def _find_frequent_items(links: DataFrame, min_common: int) -> DataFrame:
    """Return items with enough users; `is_shared` marks those with `min_common` heavy users or more.

    `reach` counts every possible contribution to an item's pairs: its stripes, plus the heavy
    users who emit no stripe for it.
    """
    is_shared = F.count("slices") >= min_common
    stripe_count = F.sum(F.coalesce("slices", F.lit(1)))
    items = links.groupBy("item_id").agg(
        is_shared.alias("is_shared"),
        F.when(is_shared, stripe_count).otherwise(F.count("*")).alias("reach"),
    )
    return items.filter(F.col("reach") >= min_common)


def _index_items(
    items: DataFrame, attributes: DataFrame | None
) -> tuple[DataFrame, ItemRanges]:
    """Assign item indices that are contiguous for equal attributes within a popularity tier."""
    if attributes is None:
        items = items.withColumns({"norm": F.lit(1.0), "is_candidate": F.lit(True)})
    else:
        items = items.join(
            attributes.withColumn("norm", F.col("norm").cast("double")), "item_id"
        )
    tiered = items.withColumn("tier", F.floor(F.log2("reach") * _TIERS_PER_DOUBLING))
    indexed = with_row_number(
        tiered, [], ["tier", *_ATTRIBUTE_COLUMNS, "item_id"], "item"
    )
    items = materialize(
        indexed.withColumn("item", F.col("item").cast("int")), "frequent-items"
    )
    ranges = items.groupBy("tier", *_ATTRIBUTE_COLUMNS).agg(
        F.min("item").alias("first")
    )
    ranges = ranges.toArrow().sort_by("first")
    return items, ItemRanges(*(ranges[name].to_numpy() for name in ItemRanges._fields))


def _estimate_slice_load(heavy_links: DataFrame) -> float:
    """Estimate the load of heavy baskets, in partner entries, for choosing the partition count.

    Every partition may receive all heavy baskets. If that exceeds its capacity, there must be
    enough partitions that each receives only a subset: a basket is replicated to at most as many
    partitions as it has movies.
    """
    basket_sizes = count_by(heavy_links, "user_id", "size")
    total, sum_of_squares = basket_sizes.agg(
        F.zeroifnull(F.sum("size")), F.sum(F.col("size") ** 2)
    ).first()
    return total if total <= PARTNERS_PER_LANE else sum_of_squares


def _slice_baskets(heavy_links: DataFrame, num_partitions: int) -> DataFrame:
    """Pair each sorted `basket` slice with the user's links in each partition (`senders`)."""
    slice_id = F.pmod(F.xxhash64("item"), "slices").alias("slice")
    basket = F.sort_array(F.collect_list(F.struct("item", "value"))).alias("basket")
    slices = heavy_links.groupBy("user_id", slice_id).agg(basket)
    all_slice_ids = F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    # Limit each row's `senders` to roughly the size of one slice, regardless of basket size.
    sender_bucket = F.floor(slice_id / num_partitions)
    return (
        heavy_links.groupBy("user_id", "slices", "lane", sender_bucket)
        .agg(F.collect_list(F.struct("item", "value", "reach")).alias("senders"))
        .withColumn("slice", all_slice_ids)
        .join(slices, ["user_id", "slice"])
        .select("lane", "senders", "basket")
    )


def _merge_partial_totals(pairs: DataFrame, heavy_links: DataFrame | None) -> DataFrame:
    """Merge the partial totals of pairs that no single partition fully aggregated."""
    agg_exprs = (F.sum(name).alias(name) for name in _AGGREGATE_COLUMNS)
    merged = pairs.filter("NOT is_complete").groupBy(*_PAIR_KEY).agg(*agg_exprs)
    if heavy_links is not None:
        merged = _add_heavy_users(merged, heavy_links)
    return pairs.filter("is_complete").drop("is_complete").unionByName(merged)


def _add_heavy_users(pairs: DataFrame, heavy_links: DataFrame) -> DataFrame:
    """Add contributions from heavy users who emitted no stripe (below the threshold per pair)."""
    skipped_links = heavy_links.filter("NOT is_shared").select(
        "user_id", "item", "value"
    )
    partners = heavy_links.select("user_id", "item", "value").toDF(
        "user_id", "partner", "partner_value"
    )
    pairs_with_users = skew_join(pairs, skipped_links, "item", "left")
    product = F.col("value") * F.col("partner_value")
    return (
        skew_join(pairs_with_users, partners, ["user_id", "partner"], "left")
        .groupBy(*_PAIR_KEY)
        .agg(
            (F.max("common_users") + F.count(product)).alias("common_users"),
            (F.max("product_sum") + F.zeroifnull(F.sum(product))).alias("product_sum"),
        )
    )
