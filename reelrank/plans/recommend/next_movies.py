"""Predict which movies each user is likely to rate next."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.cooccurrence import find_nearest_neighbours
from reelrank.operators.ranking import with_row_number
from reelrank.operators.totals import count_by, user_item_pairs
from reelrank.operators.voting import (
    top_n_by_votes,
    build_chart_ballots,
    build_neighbour_ballots,
)
from reelrank.plans.learning.splits import hold_out_latest
from reelrank.schemas import MIN_REVIEWS
from reelrank.scratch import materialize, new_scratch_path
from reelrank.sources.tables import read_table

NEIGHBOUR_COUNT = 10
MIN_COMMON_RATERS = 3
# Added to a movie's rater count to down-weight votes from movies with few ratings.
SHRINKAGE = 20
# Far below any neighbour weight, so popularity only breaks ties and pads short lists.
POPULARITY_WEIGHT = 1e-12


def recommend_movies(
    training: DataFrame, n: int = 10, min_raters: int = MIN_REVIEWS
) -> DataFrame:
    """Return each training user's top `n` unrated movies with at least `min_raters` raters.

    `training` has one row per `user_id` and `item_id`. The model is item-based nearest
    neighbours: each movie votes for the candidates most often co-rated with it, weighted by
    their conditional frequency among its raters.
    """
    raters = materialize(count_by(training, "item_id", "raters"), "raters")
    movies = raters.withColumns(
        {"norm": F.lit(1.0), "is_candidate": F.col("raters") >= min_raters}
    )

    interactions = training.withColumn("value", F.lit(1))
    neighbours = (
        find_nearest_neighbours(
            interactions, movies, MIN_COMMON_RATERS, NEIGHBOUR_COUNT
        )
        .join(raters, "item_id")
        .withColumn("weight", F.col("common_users") / (F.col("raters") + SHRINKAGE))
    )
    neighbour_votes = build_neighbour_ballots(training, neighbours, is_seed=F.lit(True))

    users = materialize(count_by(training, "user_id", "basket_size"), "users")
    chart = with_row_number(
        movies.filter("is_candidate"), [], [F.desc("raters"), "item_id"], "place"
    )
    chart = chart.withColumn("weight", POPULARITY_WEIGHT / F.col("place"))
    return top_n_by_votes(
        neighbour_votes.union(build_chart_ballots(users, chart, n)), users, n
    )


def run_recommend_movies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ten recommendations per user, trained with active users' latest ratings held out."""
    path = output_dir or new_scratch_path(spark, "recommendations")
    pairs = user_item_pairs(read_table(spark, data_dir, "ratings"), in_parts=True)
    training, _ = hold_out_latest(pairs.drop("mean_rating", "best_rating"))
    recommendations = recommend_movies(training)
    recommendations.write.parquet(path, mode="overwrite")
    return spark.read.schema(recommendations.schema).parquet(path)
