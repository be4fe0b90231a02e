"""Frequent itemset mining over the movies each user likes.

Itemsets grow one movie at a time, as in Apriori, with both the candidates and their supporting
users (`fans`) stored in tables. MLlib's FP-growth would instead collect all frequent movies in
one process and each user's likes in one row.

Internally, itemsets are ordered by ascending like count. They are only ever extended with more
popular movies, so the fans of the most popular movies are looked up but never enumerated.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.operators.cooccurrence import compute_cooccurrences
from reelrank.operators.joins import skew_join
from reelrank.operators.spread import KeyPartitioner
from reelrank.operators.totals import count_by, liked_links
from reelrank.scratch import LoopState, materialize, materialize_with_metrics
from reelrank.sources.tables import read_table

# Each row of `fans` explodes into several probes, so reduce the rows per task by this factor.
_FAN_WEIGHT = 2


def liked_together_sets(ratings: DataFrame, min_fans: int = 20) -> DataFrame:
    """Return all sets of two or more movies liked by at least `min_fans` users, with exact counts."""
    likes = materialize(liked_links(ratings), "likes")
    levels = [materialize(_frequent_pairs(likes, min_fans), "pairs")]
    state = LoopState("fans")
    fans = likes.select("user_id", F.array("item_id").alias("items"))
    while True:
        candidates, metrics = materialize_with_metrics(
            _generate_candidates(levels[-1]), "candidates", size=F.count("*")
        )
        if not metrics.size:
            break
        parents = materialize(_parent_itemsets(candidates).select("items"), "parents")
        if len(levels) == 1:
            fans = state.save(_extend(fans, parents))
        else:
            fans = state.save(skew_join(fans, parents, "items", "left_semi"))
        fans = state.save(_extend(fans, candidates))
        frequent_itemsets = count_by(fans, "items", "fan_count").filter(
            F.col("fan_count") >= min_fans
        )
        levels.append(materialize(frequent_itemsets, "liked-sets"))
    return reduce(DataFrame.unionByName, levels).select(
        F.sort_array("items").alias("item_ids"),
        F.size("items").alias("set_size"),
        "fan_count",
    )


def _frequent_pairs(likes: DataFrame, min_fans: int) -> DataFrame:
    pairs = compute_cooccurrences(likes.withColumn("value", F.lit(1)), min_fans)
    return pairs.select(
        F.array("item_id", "partner_id").alias("items"),
        F.col("common_users").alias("fan_count"),
    )


def _itemset_prefix() -> Column:
    """Return `items` without its last element."""
    return F.slice("items", 1, F.size("items") - 1)


def _split_prefix_and_last_item(itemsets: DataFrame) -> DataFrame:
    """Split `items` into its prefix (`stem`) and last `item_id`, keeping any other columns."""
    return itemsets.withColumns(
        {"stem": _itemset_prefix(), "item_id": F.element_at("items", -1)}
    ).drop("items")


def _generate_candidates(itemsets: DataFrame) -> DataFrame:
    """Generate (k+1)-itemsets whose subsets omitting the first, last or second-last item are all frequent."""
    extensions = _split_prefix_and_last_item(itemsets.select("items"))
    suffixes = itemsets.select(
        "items", F.slice("items", 2, F.size("items")).alias("stem")
    )
    joined = skew_join(suffixes, extensions, "stem").withColumn(
        "stem", _itemset_prefix()
    )
    return skew_join(joined, extensions, ["stem", "item_id"], "left_semi").select(
        F.concat("items", F.array("item_id")).alias("items")
    )


def _parent_itemsets(candidates: DataFrame) -> DataFrame:
    """Return the itemsets whose fans `_extend` needs, with their candidates' last items as `endings`."""
    without_second_last = F.array_remove("items", F.element_at("items", -2))
    parents = F.explode(F.array(_itemset_prefix(), without_second_last))
    return (
        candidates.select(
            parents.alias("parent"), F.element_at("items", -1).alias("item_id")
        )
        .groupBy(F.col("parent").alias("items"))
        .agg(F.sort_array(F.collect_set("item_id")).alias("endings"))
    )


def _extend(fans: DataFrame, candidates: DataFrame) -> DataFrame:
    """Find each candidate's fans by intersecting the fans of its two parent itemsets.

    Each parent omits one of the candidate's last two items. Each row of `fans` is shuffled with
    its whole `endings` array, which is only exploded afterwards to match the two parents.
    """
    row_count = fans.count()
    by_itemset = KeyPartitioner(fans, "items", row_count)
    by_user = KeyPartitioner(fans, "user_id", row_count, _FAN_WEIGHT)
    probes = by_user.deal_exploded(
        by_itemset.join(fans, _parent_itemsets(candidates)), "endings", "item_id"
    )
    partition_keys = [*by_user.keys, "item_id", _itemset_prefix()]
    # Lead with a hash so that the sort rarely needs string comparisons.
    extension_window = Window.partitionBy(F.xxhash64(*partition_keys), *partition_keys)
    ends_with_item = F.col("item_id") == F.element_at("items", -1)
    return (
        probes.withColumn(
            "is_fan", F.bool_or(ends_with_item).over(extension_window) & ~ends_with_item
        )
        .filter("is_fan")
        .select("user_id", F.concat("items", F.array("item_id")).alias("items"))
    )


def run_liked_together_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all sets of movies that at least 20 users like together."""
    return liked_together_sets(read_table(spark, data_dir, "ratings"))
