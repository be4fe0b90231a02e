"""The genre ranking and its component transformations.

All non-null ratings count, including duplicates and out-of-range values. Ids are compared as
exact strings. The review threshold applies before ranking, ranking uses unrounded means, and
ties are kept.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.ratings import average_rating
from reelrank.operators.genres import explode_genres, item_genres
from reelrank.operators.joins import skew_join
from reelrank.operators.ranking import (
    filter_best_rated,
    top_n_per_group,
    with_row_number,
    top_k_by_dense_rank,
)
from reelrank.operators.totals import roll_up_totals, item_averages
from reelrank.schemas import GENRES, MIN_REVIEWS, PRECISION
from reelrank.scratch import materialize
from reelrank.sources.tables import read_table, read_tables

SWEEP_THRESHOLDS = (0, 10, 25, 50, 100, 500)


def join_catalogue(
    averages: DataFrame, movies: DataFrame, genres: Sequence[str] = GENRES
) -> DataFrame:
    """Join `title` and `genre` onto item averages, one row per catalogue row and flagged genre."""
    catalogue = explode_genres(movies, ["id", "title"], genres).withColumnRenamed(
        "id", "item_id"
    )
    return skew_join(catalogue, averages, "item_id")


def top_rated_by_genre(
    ratings: DataFrame,
    movies: DataFrame,
    min_reviews: int = MIN_REVIEWS,
    precision: int = PRECISION,
    genres: Sequence[str] = GENRES,
) -> DataFrame:
    """Return each genre's top-rated movies among those with at least `min_reviews` ratings."""
    candidates = join_catalogue(item_averages(ratings, min_reviews), movies, genres)
    return filter_best_rated(candidates, "genre").select(
        "title", "genre", F.round("avg_rating", precision).alias("avg_rating")
    )


def top_k_per_genre(
    ratings: DataFrame,
    movies: DataFrame,
    k: int = 10,
    min_reviews: int = MIN_REVIEWS,
    precision: int = PRECISION,
) -> DataFrame:
    """Return the movies in each genre's top `k` dense ranks; ties can yield more than `k`."""
    candidates = join_catalogue(item_averages(ratings, min_reviews), movies)
    return top_k_by_dense_rank(
        candidates, ["genre"], [F.desc("avg_rating")], k, "genre_rank"
    ).select(
        "genre",
        "genre_rank",
        "item_id",
        "title",
        F.round("avg_rating", precision).alias("avg_rating"),
    )


def genre_rankings(
    ratings: DataFrame, movies: DataFrame, min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Return the per-genre dense rank of every movie with at least `min_reviews` ratings.

    A full ranking cannot be pruned and one genre may hold much of the catalogue. To avoid skew,
    the distinct means are ranked across many tasks and joined back.
    """
    candidates = materialize(
        join_catalogue(item_averages(ratings, min_reviews), movies), "matches"
    )
    means = candidates.select("genre", "avg_rating").distinct()
    ranks = with_row_number(means, ["genre"], [F.desc("avg_rating")], "genre_rank")
    # Wrap the join key in a struct to make it null-safe: a threshold of 0 allows null means.
    mean = F.struct("avg_rating").alias("mean")
    return skew_join(
        candidates.select("*", mean),
        ranks.select("genre", mean, "genre_rank"),
        ["genre", "mean"],
    ).select(
        "genre",
        F.col("genre_rank").cast("int"),
        "item_id",
        "title",
        "avg_rating",
        "count_rating",
    )


def movie_rating_stats(
    ratings: DataFrame, min_reviews: int = MIN_REVIEWS, precision: int = PRECISION
) -> DataFrame:
    """Return each rated item's rating count, rounded average and whether it meets the threshold."""
    return item_averages(ratings).select(
        "item_id",
        "count_rating",
        F.round("avg_rating", precision).alias("avg_rating"),
        (F.col("count_rating") >= min_reviews).alias("qualifies"),
    )


def min_reviews_sweep(
    ratings: DataFrame, movies: DataFrame, thresholds: Sequence[int] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Return each genre's top movies at several review thresholds, scanning the ratings once."""
    candidates = (
        item_averages(ratings, min(thresholds))
        .join(item_genres(movies), "item_id")
        .withColumn("min_reviews", F.explode(F.lit(sorted(set(thresholds)))))
        .filter(F.col("count_rating") >= F.col("min_reviews"))
    )
    return filter_best_rated(candidates, "min_reviews", "genre").select(
        "min_reviews", "genre", "item_id", "avg_rating", "count_rating"
    )


def weighted_top_movies(
    ratings: DataFrame, movies: DataFrame, prior_weight: int = MIN_REVIEWS, n: int = 10
) -> DataFrame:
    """Return each genre's top `n` movies using a Bayesian average instead of a hard threshold.

    A movie is scored as if it had `prior_weight` additional ratings at its genre's mean, so a
    few high ratings cannot put it at the top.
    """
    candidates = item_averages(ratings, 1).join(item_genres(movies), "item_id")
    # Safe to broadcast: one row per genre, regardless of input size.
    priors = roll_up_totals(candidates, "genre").select(
        "genre", average_rating().alias("prior")
    )
    score = (F.col("rating_sum") + prior_weight * F.col("prior")) / (
        F.col("count_rating") + prior_weight
    )
    scored = candidates.join(F.broadcast(priors), "genre").withColumn("score", score)
    return top_n_per_group(scored, ["genre"], [F.desc("score"), "item_id"], n).select(
        "genre", "position", "item_id", "score", "count_rating"
    )


def run_top_rated_by_genre(
    spark: SparkSession,
    data_dir: str,
    min_reviews: int = MIN_REVIEWS,
    precision: int = PRECISION,
) -> DataFrame:
    """Find each genre's top-rated movies among those that meet the review threshold."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    return top_rated_by_genre(ratings, movies, min_reviews, precision)


def run_top_k_per_genre(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    min_reviews: int = MIN_REVIEWS,
    precision: int = PRECISION,
) -> DataFrame:
    """List the movies in each genre's top `k` ranks."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    return top_k_per_genre(ratings, movies, k, min_reviews, precision)


def run_genre_rankings(
    spark: SparkSession, data_dir: str, min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Rank every movie that meets the review threshold within each of its genres."""
    return genre_rankings(
        *read_tables(spark, data_dir, "ratings", "movies"), min_reviews
    )


def run_movie_rating_stats(
    spark: SparkSession,
    data_dir: str,
    min_reviews: int = MIN_REVIEWS,
    precision: int = PRECISION,
) -> DataFrame:
    """Count and average each movie's ratings and flag whether it meets the review threshold."""
    return movie_rating_stats(
        read_table(spark, data_dir, "ratings"), min_reviews, precision
    )


def run_movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the catalogue's genre flags into one row per movie and genre."""
    return explode_genres(read_table(spark, data_dir, "movies"), ["id", "title"])


def run_min_reviews_sweep(
    spark: SparkSession, data_dir: str, thresholds: Sequence[int] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Show how each genre's top movies change with the review threshold."""
    return min_reviews_sweep(
        *read_tables(spark, data_dir, "ratings", "movies"), thresholds
    )


def run_weighted_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each genre's top ten movies by Bayesian average, with the genre mean as the prior."""
    return weighted_top_movies(*read_tables(spark, data_dir, "ratings", "movies"))
