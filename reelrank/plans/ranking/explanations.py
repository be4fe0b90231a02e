"""Ranking diagnostics: why a movie was excluded and how robust each genre's result is."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.functions.ratings import is_counted
from reelrank.operators.genres import genre_lists, item_genres
from reelrank.operators.ranking import filter_best_rated, top_n_per_group
from reelrank.operators.totals import item_averages, filter_by_min_reviews
from reelrank.schemas import MIN_RATING, MIN_REVIEWS
from reelrank.scratch import materialize
from reelrank.sources.tables import read_tables


def ranking_outcomes(
    ratings: DataFrame, movies: DataFrame, min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Label every rated or catalogued movie id with its ranking `outcome`.

    The outcome is the first matching exclusion reason (`not_catalogued`, `no_genre`,
    `too_few_ratings`, `outranked`), or `winner` if the movie ranks first in any of its genres.
    """
    catalogue = (
        movies.select(F.col("id").alias("item_id"), F.lit(True).alias("is_listed"))
        .dropna()
        .distinct()
        .join(genre_lists(movies), "item_id", "left")
    )
    items = catalogue.join(item_averages(ratings), "item_id", "full").fillna(
        0, "count_rating"
    )
    items = materialize(items, "items")
    has_min_reviews = F.col("count_rating") >= min_reviews
    candidates = items.filter(has_min_reviews).withColumn("genre", F.explode("genres"))
    wins = (
        filter_best_rated(candidates, "genre")
        .groupBy("item_id")
        .agg(F.count("*").alias("genres_won"))
    )
    outcome = (
        F.when(F.col("is_listed").isNull(), "not_catalogued")
        .when(F.col("genres").isNull(), "no_genre")
        .when(~has_min_reviews, "too_few_ratings")
        .when(F.col("genres_won").isNull(), "outranked")
        .otherwise("winner")
    )
    return items.join(wins, "item_id", "left").select(
        "item_id", outcome.alias("outcome"), "count_rating", "avg_rating"
    )


def winner_margins(
    ratings: DataFrame, movies: DataFrame, min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Compute the margin between each genre's top movie and the runner-up.

    Ties go to the smaller id, with a margin of 0. A `margin` within about twice its
    `standard_error` may be noise. `ratings_to_overturn` is the number of additional minimum
    ratings that would drop the leader below the runner-up, i.e. the cost of a rating attack.
    """
    totals = (
        ratings.filter(is_counted())
        .groupBy("item_id")
        .agg(
            F.count("*").alias("count_rating"),
            F.sum("rating").alias("rating_sum"),
            (F.var_samp("rating") / F.count("*")).alias("mean_variance"),
        )
    )
    candidates = filter_by_min_reviews(totals, min_reviews).join(
        item_genres(movies), "item_id"
    )
    runner_up = F.lead(F.struct("*")).over(
        Window.partitionBy("genre").orderBy("position")
    )
    leaders = (
        top_n_per_group(candidates, ["genre"], [F.desc("avg_rating"), "item_id"], 2)
        .withColumn("next", runner_up)
        .filter(F.col("position") == 1)
    )
    # Use exact integer arithmetic so that a tie is not mistaken for an overturned lead.
    count, total, next_count, next_total = (
        F.col(name).cast("decimal(19, 0)")
        for name in (
            "count_rating",
            "rating_sum",
            "next.count_rating",
            "next.rating_sum",
        )
    )
    gap = total * next_count - next_total * count
    step = next_total - MIN_RATING * next_count
    return leaders.select(
        "genre",
        "item_id",
        "avg_rating",
        F.col("next.item_id").alias("runner_up_id"),
        (F.col("avg_rating") - F.col("next.avg_rating")).alias("margin"),
        F.sqrt(F.col("mean_variance") + F.col("next.mean_variance")).alias(
            "standard_error"
        ),
        F.when(step > 0, F.call_function("div", gap, step) + 1).alias(
            "ratings_to_overturn"
        ),
    )


def run_ranking_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each movie ranks first in a genre, or why it was excluded."""
    return ranking_outcomes(*read_tables(spark, data_dir, "ratings", "movies"))


def run_winner_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each genre's winning margin and how many minimum ratings would overturn it."""
    return winner_margins(*read_tables(spark, data_dir, "ratings", "movies"))
