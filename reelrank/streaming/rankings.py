"""Streaming jobs for average ratings, top movies and threshold alerts."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.ratings import average_rating, is_counted, is_valid
from reelrank.operators.genres import explode_genres
from reelrank.operators.joins import skew_join
from reelrank.operators.ranking import (
    filter_best_rated,
    top_n_per_group,
    deduplicate_by_max,
)
from reelrank.operators.totals import aggregate_ratings
from reelrank.schemas import MIN_REVIEWS, PRECISION
from reelrank.scratch import materialize, new_scratch_path
from reelrank.sinks.batch_table import BatchTable
from reelrank.sources.tables import read_table, read_tables
from reelrank.streaming.feed import FeedJob


class LiveTopMovies(FeedJob):
    """Maintains `winners`, the top-rated movies per genre based on the feed's ratings.

    The state store holds a count and a sum per movie. Totals for movies with enough ratings are
    also upserted into `contenders`, so a runner-up can be promoted when a top movie's average falls.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        movies: DataFrame,
        min_reviews: int = MIN_REVIEWS,
        precision: int = PRECISION,
        max_disorder: int | None = None,
    ):
        super().__init__(spark, path, max_disorder)
        self.movies = movies
        self.min_reviews = min_reviews
        self.precision = precision
        self.contenders = BatchTable(
            spark,
            f"{path}/contenders",
            "item_id string, count_rating bigint, rating_sum bigint",
            key=["item_id"],
            merge=lambda totals: deduplicate_by_max(
                totals, ["item_id"], ["count_rating"]
            ),
        )
        self.winners = BatchTable(
            spark,
            f"{path}/winners",
            "genre string, item_id string, title string, avg_rating double, count_rating bigint",
        )

    def transform(self, feed: DataFrame) -> DataFrame:
        totals = aggregate_ratings(
            self.without_copies(feed.filter(is_counted())), "item_id"
        )
        return totals.filter(F.col("count_rating") >= self.min_reviews)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.contenders.add(batch_id, batch_df)
        averages = self.contenders.read().select("*", average_rating())
        candidates = skew_join(self._catalogue, averages, "item_id")
        rounded_avg = F.round("avg_rating", self.precision)
        top_movies = filter_best_rated(candidates, "genre").withColumn(
            "avg_rating", rounded_avg
        )
        self.winners.replace(batch_id, top_movies)

    def result(self) -> DataFrame:
        return self.winners.read()

    @cached_property
    def _catalogue(self) -> DataFrame:
        movie_genres = explode_genres(self.movies, ["id", "title"]).withColumnRenamed(
            "id", "item_id"
        )
        return materialize(movie_genres, "catalogue-genres")


class CurrentAverages(FeedJob):
    """Maintains per-movie `averages` using only each user's latest rating.

    The state store holds the latest rating per (user, movie), ordered by timestamp (nulls
    lowest), then by `rating_id`. It also holds the rating in effect after the pair's first batch,
    which is retracted from the totals on the first update. Only later updates need a lookup in
    the small `replacements` table. Micro-batches are identified by their start timestamps.
    """

    _PAIR = ["user_id", "item_id"]

    def __init__(self, spark: SparkSession, path: str, max_disorder: int | None = None):
        super().__init__(spark, path, max_disorder)
        self.replacements = BatchTable(
            spark,
            f"{path}/replacements",
            "user_id string, item_id string, received_count bigint, rating int",
            key=self._PAIR,
            merge=lambda ratings: deduplicate_by_max(
                ratings, self._PAIR, ["received_count"]
            ),
        )
        self.averages = BatchTable(
            spark,
            f"{path}/averages",
            "item_id string, rater_count bigint, rating_sum bigint, received_count bigint",
            key=["item_id"],
            merge=self._summed,
        )

    def transform(self, feed: DataFrame) -> DataFrame:
        """Emit (user, movie) pairs whose latest rating changed, plus movie counts with a null user."""
        batch_time = F.unix_micros(F.current_timestamp())
        version_cols = ["timestamp", "rating_id", "rating"]
        return (
            self.without_copies(feed.filter(is_valid()))
            .withColumn("user_id", F.explode(F.array("user_id", F.lit(None))))
            .withColumn("age", -batch_time)
            .groupBy(self._PAIR)
            .agg(
                F.count("*").alias("received_count"),
                F.max(F.struct(*version_cols, "age")).alias("standing"),
                F.max(F.struct("age", *version_cols)).alias("first"),
            )
            .filter(F.col("user_id").isNull() | (F.col("standing.age") == -batch_time))
            .select(
                # Spark cannot cache a batch with a known sort order, so wrap the keys in a struct.
                F.struct(*self._PAIR).alias("pair"),
                "received_count",
                "standing.rating",
                F.when(F.col("first.age") != -batch_time, F.col("first.rating")).alias(
                    "first_rating"
                ),
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = batch_df.select("pair.*", "*")
        upserts = batch_df.dropna(subset="user_id")
        prev_rating = F.col("first_rating")
        updates = upserts.filter(prev_rating.isNotNull())
        possible_repeat_updates = updates.filter(F.col("received_count") > 2)
        if not possible_repeat_updates.isEmpty():
            prev_updates = self.replacements.read_subset(
                lambda stored: skew_join(
                    stored, possible_repeat_updates, self._PAIR, "left_semi"
                )
            ).select(*self._PAIR, F.col("rating").alias("last_rating"))
            upserts = upserts.join(prev_updates, self._PAIR, "left")
            prev_rating = F.nvl("last_rating", prev_rating)
        deltas = upserts.select(
            "item_id",
            prev_rating.isNull().cast("int").alias("rater_count"),
            (F.col("rating") - F.zeroifnull(prev_rating)).alias("rating_sum"),
        )
        received_counts = batch_df.filter(F.col("user_id").isNull()).select(
            "item_id", "received_count"
        )
        totals = self._summed(
            deltas.unionByName(received_counts, allowMissingColumns=True)
        )
        # Order matters: the deltas must be computed before this batch is added to `replacements`.
        self.averages.add(batch_id, totals)
        self.replacements.add(batch_id, updates)

    def result(self) -> DataFrame:
        return self.averages.read().select(
            "item_id",
            "rater_count",
            (F.col("rating_sum") / F.col("rater_count")).alias("avg_rating"),
            (F.col("received_count") - F.col("rater_count")).alias("replaced_count"),
        )

    @staticmethod
    def _summed(totals: DataFrame) -> DataFrame:
        return totals.groupBy("item_id").agg(
            F.sum("rater_count").alias("rater_count"),
            F.sum("rating_sum").alias("rating_sum"),
            F.max("received_count").alias("received_count"),
        )


class ThresholdAlerts(FeedJob):
    """Appends a row to `alerts` when feed ratings bring a movie up to the review threshold.

    Only a movie's first `min_reviews` feed ratings can affect the result. `first_ratings` stores
    and deduplicates just these, so no state is needed for other ids. If an earlier rating arrives
    after an alert was emitted, a row marked `is_correction` supersedes that alert.
    """

    _ARRIVAL = ("received_at", "rating_id")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ratings: DataFrame,
        min_reviews: int = MIN_REVIEWS,
    ):
        super().__init__(spark, path, max_disorder=None)
        self.ratings = ratings
        self.min_reviews = min_reviews
        self.base = BatchTable(
            spark,
            f"{path}/base",
            "item_id string, count_rating bigint, rating_sum bigint",
        )
        self.first_ratings = BatchTable(
            spark,
            f"{path}/first_ratings",
            "item_id string, rating_id bigint, received_at timestamp, rating int, "
            "base_count bigint, base_sum bigint",
            key=["item_id"],
            merge=lambda ratings: self._needed(self._first(ratings)),
        )
        self.alerts = BatchTable(
            spark,
            f"{path}/alerts",
            "item_id string, base_count bigint, rating_id bigint, reached_at timestamp, "
            "avg_rating double, is_correction boolean",
            key=["item_id"],
            merge=self._earliest,
        )

    def transform(self, feed: DataFrame) -> DataFrame:
        return feed.filter(is_counted()).select(
            "item_id", "rating_id", "received_at", "rating"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.base.replace(
            "history", aggregate_ratings(self.ratings.filter(is_counted()), "item_id")
        )
        base_totals = self.base.read().toDF("item_id", "base_count", "base_sum")
        ranked = self._first(batch_df).join(base_totals, "item_id", "left")
        self.first_ratings.add(
            batch_id, self._needed(ranked.fillna(0, ["base_count", "base_sum"]))
        )

        new_ratings = self.first_ratings.read_batch(batch_id)
        at_threshold = (
            self.first_ratings.read_subset(
                lambda stored: stored.join(new_ratings, "item_id", "semi")
            )
            .groupBy("item_id", "base_count", "base_sum")
            .agg(
                F.count("*").alias("feed_count"),
                F.sum("rating").alias("feed_sum"),
                F.max(F.struct(*self._ARRIVAL)).alias("last"),
            )
            .filter(F.col("base_count") + F.col("feed_count") == self.min_reviews)
            .select(
                "item_id",
                "base_count",
                "last.rating_id",
                F.col("last.received_at").alias("reached_at"),
                ((F.col("base_sum") + F.col("feed_sum")) / self.min_reviews).alias(
                    "avg_rating"
                ),
            )
        )
        existing_alerts = self.alerts.read().select(
            "item_id", F.col("rating_id").alias("announced_id")
        )
        new_alerts = (
            at_threshold.join(existing_alerts, "item_id", "left")
            .filter(~F.col("rating_id").eqNullSafe(F.col("announced_id")))
            .withColumn("is_correction", F.col("announced_id").isNotNull())
        )
        self.alerts.add(batch_id, new_alerts)

    def result(self) -> DataFrame:
        return self.alerts.read().drop("is_correction")

    def _first(self, ratings: DataFrame) -> DataFrame:
        return top_n_per_group(
            ratings.distinct(), ["item_id"], self._ARRIVAL, self.min_reviews
        )

    def _needed(self, ranked: DataFrame) -> DataFrame:
        is_within_threshold = (
            F.col("base_count") + F.col("position") <= self.min_reviews
        )
        return ranked.filter(is_within_threshold).drop("position")

    @staticmethod
    def _earliest(alerts: DataFrame) -> DataFrame:
        return top_n_per_group(
            alerts, ["item_id"], ["reached_at", "rating_id"], 1
        ).drop("position")


def run_stream_top_movies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the top-rated movies per genre as ratings arrive."""
    feed, movies = read_tables(spark, data_dir, "rating_feed", "movies")
    job = LiveTopMovies(
        spark, output_dir or new_scratch_path(spark, "live-winners"), movies
    )
    return job.replay(feed).result()


def run_stream_current_movie_averages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update movie averages using only each user's latest rating."""
    job = CurrentAverages(spark, output_dir or new_scratch_path(spark, "live-averages"))
    return job.replay(read_table(spark, data_dir, "rating_feed")).result()


def run_stream_threshold_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit one alert per movie when it reaches the 50 ratings required for ranking."""
    feed, ratings = read_tables(spark, data_dir, "rating_feed", "ratings")
    job = ThresholdAlerts(
        spark, output_dir or new_scratch_path(spark, "alerts"), ratings
    )
    return job.replay(feed).result()
