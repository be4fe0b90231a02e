"""Item-item similarity and recommendations based on co-rated and co-liked movies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.cooccurrence import find_nearest_neighbours
from reelrank.operators.totals import count_by, user_item_pairs
from reelrank.operators.voting import top_n_by_votes, build_neighbour_ballots
from reelrank.schemas import LIKE_THRESHOLD
from reelrank.scratch import materialize
from reelrank.sources.tables import read_table


def _max_rating_per_pair(ratings: DataFrame) -> DataFrame:
    value = F.col("best_rating").alias("value")
    return materialize(
        user_item_pairs(ratings).select("user_id", "item_id", value), "best-ratings"
    )


def similar_movies(
    ratings: DataFrame, n: int = 10, min_common_raters: int = 5
) -> DataFrame:
    """Return each movie's `n` nearest neighbours by cosine similarity of their rating vectors.

    Uses the highest valid rating for each user-movie pair.
    """
    max_ratings = _max_rating_per_pair(ratings)
    norms = max_ratings.groupBy("item_id").agg(
        F.sqrt(F.sum(F.col("value") ** 2)).alias("norm")
    )
    norms = materialize(norms, "norms").withColumn("is_candidate", F.lit(True))
    return find_nearest_neighbours(max_ratings, norms, min_common_raters, n).select(
        "item_id",
        "position",
        F.col("partner_id").alias("similar_id"),
        "similarity",
        F.col("common_users").alias("common_raters"),
    )


def also_liked_recommendations(
    ratings: DataFrame, n: int = 5, neighbour_count: int = 20, min_weight: int = 3
) -> DataFrame:
    """Return each user's top `n` unrated movies by co-occurrence with the movies they like.

    Each liked movie votes for its top `neighbour_count` neighbours, ranked and weighted by the
    number of users who like both.
    """
    max_ratings = _max_rating_per_pair(ratings)
    is_liked = F.col("value") >= LIKE_THRESHOLD
    likes = max_ratings.filter(is_liked).withColumn("value", F.lit(1))
    movies = materialize(likes.select("item_id").distinct(), "liked-movies")
    movies = movies.withColumns({"norm": F.lit(1.0), "is_candidate": F.lit(True)})
    neighbours = find_nearest_neighbours(likes, movies, min_weight, neighbour_count)
    neighbours = neighbours.withColumnRenamed("common_users", "weight")
    votes = build_neighbour_ballots(max_ratings, neighbours, is_liked)
    recommendations = top_n_by_votes(
        votes, count_by(max_ratings, "user_id", "basket_size"), n
    )
    return recommendations.withColumn("score", F.col("score").cast("long"))


def run_similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each movie's ten nearest neighbours by cosine similarity of user ratings."""
    return similar_movies(read_table(spark, data_dir, "ratings"))


def run_also_liked_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five movies per user by co-occurrence with the movies they like."""
    return also_liked_recommendations(read_table(spark, data_dir, "ratings"))
