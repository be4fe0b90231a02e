"""Recommend the top movies in each user's favourite genre, excluding those already rated.

For most users, the top chart positions contain enough unrated movies. The positions a user has
rated are tracked in a bitmask, computed in the same aggregation that finds their favourite
genre. Only users who have rated almost all of them fall back to searching the full chart.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.ratings import is_counted
from reelrank.operators.genres import item_genres
from reelrank.operators.joins import skew_join
from reelrank.operators.ranking import top_n_per_group, with_row_number
from reelrank.operators.spread import KeyPartitioner
from reelrank.operators.totals import item_averages
from reelrank.schemas import MIN_REVIEWS
from reelrank.scratch import materialize, materialize_with_metrics
from reelrank.sources.tables import read_tables

INITIAL_SEARCH_DEPTH = 62

# Positions are 1-based, and each maps to one bit of a 64-bit long.
_BITMASK_WIDTH = 63
_POSITIONS_PER_PAGE = 1024
_RECOMMENDATION_COLUMNS = ("user_id", "position", "genre", "item_id", "avg_rating")


def unseen_top_movies(
    ratings: DataFrame,
    movies: DataFrame,
    n: int = 3,
    min_reviews: int = MIN_REVIEWS,
    first_places: int = INITIAL_SEARCH_DEPTH,
) -> DataFrame:
    """Return each user's top `n` unrated movies in their most frequently rated genre."""
    if not 1 <= first_places <= _BITMASK_WIDTH:
        raise ValueError(f"first_places must lie between 1 and {_BITMASK_WIDTH}")
    genres = item_genres(movies)
    candidates = item_averages(ratings, min_reviews).join(genres, "item_id")
    candidates = candidates.select("genre", "item_id", "avg_rating")
    order_by = [F.desc("avg_rating"), "item_id"]
    top = top_n_per_group(candidates, ["genre"], order_by, first_places)
    # Safe to broadcast: at most `first_places` rows per genre.
    top = F.broadcast(
        materialize(top.withColumnRenamed("position", "place"), "chart-tops")
    )

    rated = ratings.filter(is_counted() & F.col("user_id").isNotNull())
    rated = rated.select("user_id", "item_id")
    row_count = ratings.count()
    by_item = KeyPartitioner(rated, "item_id", row_count)
    by_user = KeyPartitioner(rated, "user_id", row_count)
    by_genre = by_user.aggregate(
        by_item.join(rated, genres.join(top, ["genre", "item_id"], "left")),
        "genre",
        seen_count=(F.sum, F.lit(1)),
        seen_places=(F.bit_or, F.zeroifnull(F.expr("shiftleft(1L, place)"))),
    )
    depth = F.bit_count("seen_places") + n
    users, metrics = materialize_with_metrics(
        top_n_per_group(by_genre, ["user_id"], [F.desc("seen_count"), "genre"], 1).drop(
            "position"
        ),
        "favourite-genres",
        any_go_deeper=F.bool_or(depth > first_places),
    )

    unseen = F.filter(
        F.sequence(F.lit(1), depth), lambda pos: F.bit_get("seen_places", pos) == 0
    )
    recommendations = (
        users.filter(depth <= first_places)
        .select(
            "user_id",
            "genre",
            F.posexplode(F.slice(unseen, 1, n)).alias("index", "place"),
        )
        .withColumn("position", F.col("index") + 1)
        .join(top, ["genre", "place"])
        .select(*_RECOMMENDATION_COLUMNS)
    )
    if not metrics.any_go_deeper:
        return recommendations
    charts = with_row_number(candidates, ["genre"], order_by, "place")
    fallback = _find_unseen_in_full_charts(
        users.filter(depth > first_places), rated, charts, n
    )
    return recommendations.union(fallback.select(*_RECOMMENDATION_COLUMNS))


def _find_unseen_in_full_charts(
    users: DataFrame, rated: DataFrame, charts: DataFrame, n: int
) -> DataFrame:
    """Return each user's top `n` unrated movies from their genre's full chart, with a `position`.

    These fall within the first `seen_count + n` chart positions, so the cost scales with the
    number of ratings rather than users times movies. Long position ranges are split into pages.
    """
    depth = F.col("seen_count") + n
    page_start = F.col("page_start")
    page_starts = F.sequence(F.lit(1), depth, F.lit(_POSITIONS_PER_PAGE))
    page = F.sequence(page_start, F.least(depth, page_start + _POSITIONS_PER_PAGE - 1))
    # Rows are small but expensive to process, so partitions must not be sized by bytes.
    num_partitions = users.sparkSession.sparkContext.defaultParallelism
    positions = (
        users.withColumn("page_start", F.explode(page_starts))
        .repartition(num_partitions, "user_id", "page_start")
        .select("user_id", "genre", F.explode(page).alias("place"))
    )
    candidates = skew_join(positions, charts, ["genre", "place"])
    seen = (
        skew_join(rated, users, "user_id", "left_semi")
        .select("user_id", "item_id")
        .distinct()
    )
    return top_n_per_group(
        candidates.join(seen, seen.columns, "left_anti"), ["user_id"], ["place"], n
    )


def run_unseen_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top three unrated movies in each user's favourite genre."""
    return unseen_top_movies(*read_tables(spark, data_dir, "ratings", "movies"))
