"""Build the cleaned dataset: active users with complete profiles, and ids reindexed from 1."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.ratings import is_valid
from reelrank.functions.users import is_complete_user
from reelrank.operators.joins import skew_join
from reelrank.operators.ranking import with_row_number
from reelrank.operators.totals import count_by
from reelrank.schemas import MIN_USER_RATINGS, RATINGS, RATINGS_FILE
from reelrank.scratch import LoopState, new_scratch_path
from reelrank.sinks.delimited import write_delimited
from reelrank.sources.tables import read_tables

# Summary file written alongside the ratings, with lines such as "1200 users".
INFO_FILE = "u.info"


def clean_dataset(
    ratings: DataFrame, users: DataFrame, min_ratings: int = MIN_USER_RATINGS
) -> DataFrame:
    """Return the deduplicated valid ratings of active users with a complete profile.

    A user needs at least `min_ratings` such ratings. `user_no` and `item_no` reindex the
    remaining ids from 1 in code point order.
    """
    complete_users = users.filter(is_complete_user()).select(
        F.col("id").alias("user_id")
    )
    state = LoopState("cleaned")
    valid = state.save(ratings.filter(is_valid()).select(RATINGS.names).distinct())
    eligible_users = (
        count_by(valid, "user_id", "rating_count")
        .filter(F.col("rating_count") >= min_ratings)
        .join(complete_users.distinct(), "user_id", "left_semi")
        .select("user_id")
    )
    user_index = with_row_number(eligible_users, [], ["user_id"], "user_no")
    filtered = state.save(skew_join(valid, user_index, "user_id"))
    item_index = with_row_number(
        filtered.select("item_id").distinct(), [], ["item_id"], "item_no"
    )
    indexed = skew_join(filtered, item_index, "item_id")
    return state.save(indexed.select("user_no", "item_no", *RATINGS.names))


def write_clean_dataset(cleaned: DataFrame, output_dir: str) -> None:
    """Write the reindexed ratings in the input format, along with a summary file of counts."""
    reindexed = cleaned.select("user_no", "item_no", "rating", "timestamp")
    write_delimited(reindexed, f"{output_dir}/{RATINGS_FILE}", sep="\t", header=False)
    counts = cleaned.agg(
        F.zeroifnull(F.max("user_no")).alias("users"),
        F.zeroifnull(F.max("item_no")).alias("items"),
        F.count("*").alias("ratings"),
    )
    info = counts.unpivot([], None, "name", "count").select("count", "name")
    write_delimited(info, f"{output_dir}/{INFO_FILE}", sep=" ", header=False)


def run_clean_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write reindexed ratings for users with a complete profile and at least 20 ratings."""
    cleaned = clean_dataset(*read_tables(spark, data_dir, "ratings", "users"))
    write_clean_dataset(cleaned, output_dir or new_scratch_path(spark, "clean-dataset"))
    return cleaned
