"""Find accounts with near-duplicate sets of rated movies.

MinHash LSH generates candidate pairs, which are then verified by exact Jaccard similarity. A pair
at the default threshold of 0.7 becomes a candidate with a probability of 99.8%.

Accounts with identical sets are compared once, through a representative. LSH buckets that are
still oversized, as can happen with very popular movies, are split by prefix filtering on their
members' rarest movies. Sufficiently similar accounts must share one of those, so no pair is lost.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.operators.joins import skew_join, generate_tiled_pairs
from reelrank.operators.totals import count_by, rated_links
from reelrank.schemas import MIN_USER_RATINGS
from reelrank.scratch import materialize, materialize_with_metrics
from reelrank.sources.tables import read_table

MIN_JACCARD_SIMILARITY = 0.7
BANDS = 23
HASHES_PER_BAND = 4
MAX_BUCKET_SIZE = 64


def find_lookalike_groups(
    links: DataFrame,
    min_items: int = MIN_USER_RATINGS,
    min_similarity: float = MIN_JACCARD_SIMILARITY,
    crowded_bucket: int = MAX_BUCKET_SIZE,
) -> tuple[DataFrame, DataFrame]:
    """Group accounts with identical movie sets and find group pairs that meet `min_similarity`.

    `links` holds distinct `user_id` and `item_id` pairs. Returns the members (`user_id`, `group`,
    `item_count`) and the matches (`group_a`, `group_b`, `common_items`, `overlap`). Each group is
    identified by its minimum `user_id`.
    """
    active_users = count_by(links, "user_id", "item_count").filter(
        F.col("item_count") >= min_items
    )
    links = materialize(skew_join(links, active_users, "user_id"), "active-links")
    signatures = materialize(_minhash_signatures(links), "signatures")
    group_ids = signatures.groupBy("fingerprint").agg(F.min("user_id").alias("group"))
    members = materialize(skew_join(signatures, group_ids, "fingerprint"), "members")

    entries = members.filter(F.col("user_id") == F.col("group")).select(
        "group", "item_count", F.explode("buckets").alias("bucket")
    )
    group_links = links.withColumnRenamed("user_id", "group")
    set_sizes = F.col("item_count_a"), F.col("item_count_b")
    candidates = (
        generate_tiled_pairs(
            _split_oversized_buckets(
                entries, group_links, min_similarity, crowded_bucket
            ),
            "bucket",
            "group",
        )
        .filter(F.least(*set_sizes) / F.greatest(*set_sizes) >= min_similarity)
        .distinct()
    )
    matches = _compute_exact_jaccard(candidates, group_links).filter(
        F.col("overlap") >= min_similarity
    )
    return members.select("user_id", "group", "item_count"), matches


def approx_lookalike_raters(ratings: DataFrame, **options) -> DataFrame:
    """Return pairs of active accounts whose rated movies have a high Jaccard similarity (`overlap`).

    `options` are passed to `find_lookalike_groups`.
    """
    members, matches = find_lookalike_groups(rated_links(ratings), **options)
    exact_matches = generate_tiled_pairs(members, "group", "user_id").select(
        "user_id_a", "user_id_b", "item_count_a", F.lit(1.0)
    )
    for side in "ab":
        accounts = members.select("user_id", "group").toDF(
            f"user_{side}", f"group_{side}"
        )
        # Rebalance, because one match can fan out to all members of a large group.
        matches = skew_join(accounts, matches, f"group_{side}").hint("rebalance")
    return matches.select(
        F.least("user_a", "user_b").alias("user_a"),
        F.greatest("user_a", "user_b").alias("user_b"),
        "common_items",
        "overlap",
    ).union(exact_matches)


def _minhash_signatures(links: DataFrame) -> DataFrame:
    """Compute each account's 128-bit set fingerprint and LSH buckets with incremental aggregates."""

    def build_bucket_expr(band: int) -> str:
        seeds = range(band * HASHES_PER_BAND, (band + 1) * HASHES_PER_BAND)
        return f"xxhash64({', '.join(f'min(xxhash64(item_hash, {seed}))' for seed in seeds)})"

    fingerprint_parts = F.bit_xor("item_hash"), F.bit_xor(
        F.xxhash64(F.lit(1), "item_id")
    )
    return (
        links.withColumn("item_hash", F.xxhash64("item_id"))
        .groupBy("user_id", "item_count")
        .agg(
            F.array(*fingerprint_parts).alias("fingerprint"),
            F.array(*(F.expr(build_bucket_expr(band)) for band in range(BANDS))).alias(
                "buckets"
            ),
        )
    )


def _split_oversized_buckets(
    entries: DataFrame, links: DataFrame, min_similarity: float, max_size: int
) -> DataFrame:
    """Drop singleton buckets and split those larger than `max_size` by prefix filtering."""
    bucket_sizes = count_by(entries, "bucket", "bucket_size").filter(
        F.col("bucket_size") > 1
    )
    is_oversized = F.col("bucket_size") > max_size
    collisions, metrics = materialize_with_metrics(
        skew_join(entries, bucket_sizes, "bucket"),
        "buckets",
        has_crowds=F.bool_or(is_oversized),
    )
    if not metrics.has_crowds:
        return collisions.select(entries.columns)
    oversized = collisions.filter(is_oversized)
    accounts = materialize(oversized.select("group").distinct(), "crowded-accounts")
    account_links = materialize(
        skew_join(links, accounts, "group", "left_semi"), "crowded-links"
    )
    prefix_items = _prefix_filter_items(account_links, min_similarity)
    split_entries = skew_join(prefix_items, oversized, "group").withColumn(
        "bucket", F.xxhash64("bucket", "item_id")
    )
    # Materialize: pair generation reads the entries four times, and Spark would replan each read.
    split_entries = materialize(
        split_entries.select(entries.columns), "divided-buckets"
    )
    return collisions.filter(~is_oversized).select(entries.columns).union(split_entries)


def _prefix_filter_items(links: DataFrame, min_similarity: float) -> DataFrame:
    """Return enough of each set's rarest movies that any sufficiently similar set must share one.

    Movies are binned into a few thousand tiers ordered by frequency, so the window that finds a
    set's cutoff runs over its tiers rather than its individual movies.
    """
    popularity = F.floor(F.log2(F.count("*")) * 4)
    tier = popularity * 64 + F.pmod(F.hash("item_id"), F.lit(64))
    tiered_links = skew_join(
        links, links.groupBy("item_id").agg(tier.alias("tier")), "item_id"
    )
    suffix_window = Window.partitionBy("group").orderBy(F.desc("tier"))
    cutoffs = (
        count_by(tiered_links, ["group", "item_count", "tier"], "tier_size")
        .withColumn("remaining", F.sum("tier_size").over(suffix_window))
        .filter(F.col("remaining") / F.col("item_count") >= min_similarity)
        .groupBy("group")
        .agg(F.max("tier").alias("cutoff"))
    )
    prefix_items = skew_join(tiered_links, cutoffs, "group").filter(
        F.col("tier") <= F.col("cutoff")
    )
    return prefix_items.select("group", "item_id")


def _compute_exact_jaccard(candidates: DataFrame, links: DataFrame) -> DataFrame:
    """Compute exact Jaccard similarity per candidate pair, shuffling only the candidates' links."""
    candidates = materialize(candidates, "candidates")
    candidate_groups = candidates.select(
        F.explode(F.array("group_a", "group_b")).alias("group")
    )
    items = skew_join(
        links,
        materialize(candidate_groups.distinct(), "involved"),
        "group",
        "left_semi",
    )
    items = materialize(items.select("group", "item_id"), "involved-links")
    probes = skew_join(items.toDF("group_a", "item_id"), candidates, "group_a")
    items_b = items.toDF("group_b", "item_id")
    intersection = skew_join(probes, items_b, items_b.columns, "left_semi")
    union_size = F.col("item_count_a") + F.col("item_count_b") - F.col("common_items")
    return count_by(intersection, candidates.columns, "common_items").select(
        "group_a",
        "group_b",
        "common_items",
        (F.col("common_items") / union_size).alias("overlap"),
    )


def run_approx_lookalike_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of accounts that rated almost the same movies."""
    return approx_lookalike_raters(read_table(spark, data_dir, "ratings"))
