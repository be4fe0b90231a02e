"""Event-time aggregations of ratings: hourly totals, trending charts and user sessions.

Only ratings that reached the site on time are included, regardless of processing order. Results
are written as they change, so the latest hours, windows and sessions are visible before they close.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from reelrank.functions.dates import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    period_start,
    unix_to_timestamp,
)
from reelrank.functions.ratings import average_rating, is_counted, is_timely
from reelrank.operators.genres import item_genres
from reelrank.operators.joins import skew_join
from reelrank.operators.ranking import top_n_per_group, deduplicate_by_max
from reelrank.operators.totals import roll_up_totals, aggregate_ratings
from reelrank.scratch import new_scratch_path
from reelrank.sinks.batch_table import BatchTable
from reelrank.sources.tables import read_table, read_tables
from reelrank.streaming.feed import FeedJob

SESSION_GAP_SECONDS = 1800


class HourlyGenreRatings(FeedJob):
    """Maintains rating `totals` per genre and UTC hour.

    Each batch is pre-aggregated by movie before the genre lookup, so a heavily rated movie
    contributes only one row per hour to the join.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        movies: DataFrame,
        max_disorder: int | None = None,
    ):
        super().__init__(spark, path, max_disorder)
        self.movies = movies
        self.totals = BatchTable(
            spark,
            f"{path}/totals",
            "hour_start timestamp, genre string, count_rating bigint, rating_sum bigint",
            key=["hour_start", "genre"],
            merge=lambda totals: roll_up_totals(totals, "hour_start", "genre"),
        )

    def transform(self, feed: DataFrame) -> DataFrame:
        hour_start = unix_to_timestamp(
            period_start(F.col("timestamp"), SECONDS_PER_HOUR)
        )
        ratings = self.without_copies(feed.filter(is_timely() & is_counted()))
        return ratings.select(hour_start.alias("hour_start"), "item_id", "rating")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        by_movie = aggregate_ratings(batch_df, "hour_start", "item_id")
        with_genres = by_movie.join(item_genres(self.movies), "item_id")
        self.totals.add(batch_id, roll_up_totals(with_genres, "hour_start", "genre"))

    def result(self) -> DataFrame:
        return self.totals.read().select(
            "hour_start", "genre", "count_rating", average_rating()
        )


class TrendingMovies(FeedJob):
    """Maintains `charts` of the most-rated movies in sliding windows starting each UTC midnight.

    `totals` holds the rating count and sum per movie and day, so windows never close. Counts only
    increase, so a movie can enter a chart only in a batch that contains ratings for it. Each batch
    therefore recomputes only the affected windows for its own movies and writes just the top N.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        window_days: int = 7,
        chart_size: int = 10,
        max_disorder: int | None = None,
    ):
        super().__init__(spark, path, max_disorder)
        self.window_days = window_days
        self.chart_size = chart_size
        self.totals = BatchTable(
            spark,
            f"{path}/totals",
            "day bigint, item_id string, count_rating bigint, rating_sum bigint",
            key=["day", "item_id"],
            merge=lambda totals: roll_up_totals(totals, "day", "item_id"),
        )
        self.charts = BatchTable(
            spark,
            f"{path}/charts",
            "window_start timestamp, position int, item_id string, count_rating bigint, "
            "avg_rating double",
            key=["window_start"],
            merge=lambda candidates: self._leaders(
                deduplicate_by_max(
                    candidates, ["window_start", "item_id"], ["count_rating"]
                )
            ),
        )

    def transform(self, feed: DataFrame) -> DataFrame:
        ratings = self.without_copies(feed.filter(is_timely() & is_counted()))
        day = period_start(F.col("timestamp"), SECONDS_PER_DAY).alias("day")
        return ratings.select(day, "item_id", "rating")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.totals.add(batch_id, aggregate_ratings(batch_df, "day", "item_id"))
        batch_totals = self.totals.read_batch(batch_id)
        day = F.col("day")
        min_day, max_day = batch_totals.agg(F.min(day), F.max(day)).first()
        max_offset = (self.window_days - 1) * SECONDS_PER_DAY
        is_in_range = day.between(min_day - max_offset, max_day + max_offset)
        daily_totals = self.totals.read_subset(
            lambda df: df.filter(is_in_range).join(batch_totals, "item_id", "left_semi")
        )
        windowed = daily_totals.withColumn(
            "start",
            F.explode(F.sequence(day - max_offset, day, F.lit(SECONDS_PER_DAY))),
        )
        affected_windows = windowed.filter(
            F.col("start").between(min_day - max_offset, max_day)
        )
        candidates = roll_up_totals(affected_windows, "start", "item_id").select(
            unix_to_timestamp(F.col("start")).alias("window_start"),
            "item_id",
            "count_rating",
            average_rating(),
        )
        self.charts.add(batch_id, self._leaders(candidates))

    def result(self) -> DataFrame:
        return self.charts.read()

    def _leaders(self, candidates: DataFrame) -> DataFrame:
        order_by = [F.desc("count_rating"), "item_id"]
        return top_n_per_group(candidates, ["window_start"], order_by, self.chart_size)


class RatingSessions(FeedJob):
    """Maintains per-user `sessions`: consecutive ratings at most `gap_seconds` apart.

    Each batch is pre-aggregated into one partial session per user and time bucket, so even a hot
    key such as a shared account adds only a few rows per day. Partial sessions are merged with
    the user's stored sessions within the gap, and merged sessions supersede those they contain.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        gap_seconds: int = SESSION_GAP_SECONDS,
        max_disorder: int | None = None,
    ):
        super().__init__(spark, path, max_disorder)
        self.gap_seconds = gap_seconds
        self.sessions = BatchTable(
            spark,
            f"{path}/sessions",
            "user_id string, first_second bigint, last_second bigint, count_rating bigint, "
            "rating_sum bigint",
            key=["user_id"],
            merge=self._outermost,
        )

    def transform(self, feed: DataFrame) -> DataFrame:
        ratings = self.without_copies(
            feed.filter(is_timely()).dropna(subset=["user_id", "rating"])
        )
        return ratings.select(
            "user_id",
            F.col("timestamp").alias("first_second"),
            F.col("timestamp").alias("last_second"),
            F.lit(1).alias("count_rating"),
            F.col("rating").alias("rating_sum"),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        time_bucket = period_start(F.col("first_second"), self.gap_seconds + 1)
        partial_sessions = self._combined(batch_df.withColumn("group", time_bucket))
        cutoff = batch_df.agg(F.min("first_second")).first()[0] - self.gap_seconds
        existing_sessions = self.sessions.read_subset(
            lambda df: skew_join(
                df.filter(F.col("last_second") >= cutoff),
                partial_sessions,
                "user_id",
                "left_semi",
            )
        )
        starts_session = (
            F.col("first_second") > self._latest_end_before() + self.gap_seconds
        )
        sessionized = (
            partial_sessions.unionByName(existing_sessions)
            .withColumn("starts_session", starts_session)
            .withColumn("group", F.count_if("starts_session").over(self._timeline()))
        )
        self.sessions.add(batch_id, self._combined(sessionized))

    def result(self) -> DataFrame:
        return self.sessions.read().select(
            "user_id",
            unix_to_timestamp(F.col("first_second")).alias("first_at"),
            unix_to_timestamp(F.col("last_second")).alias("last_at"),
            "count_rating",
            average_rating(),
        )

    @staticmethod
    def _combined(partial_sessions: DataFrame) -> DataFrame:
        return (
            partial_sessions.groupBy("user_id", "group")
            .agg(
                F.min("first_second").alias("first_second"),
                F.max("last_second").alias("last_second"),
                F.sum("count_rating").alias("count_rating"),
                F.sum("rating_sum").alias("rating_sum"),
            )
            .drop("group")
        )

    @staticmethod
    def _timeline() -> WindowSpec:
        return Window.partitionBy("user_id").orderBy(
            "first_second", F.desc("count_rating")
        )

    def _latest_end_before(self) -> Column:
        preceding_window = self._timeline().rowsBetween(Window.unboundedPreceding, -1)
        return F.max("last_second").over(preceding_window)

    def _outermost(self, sessions: DataFrame) -> DataFrame:
        is_contained = F.col("first_second") <= self._latest_end_before()
        flagged_sessions = sessions.withColumn(
            "is_contained", is_contained.eqNullSafe(True)
        )
        return flagged_sessions.filter(~F.col("is_contained")).drop("is_contained")


def run_stream_hourly_genre_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the count and average of streamed ratings per genre and event-time hour."""
    feed, movies = read_tables(spark, data_dir, "rating_feed", "movies")
    job = HourlyGenreRatings(
        spark, output_dir or new_scratch_path(spark, "hourly-totals"), movies
    )
    return job.replay(feed).result()


def run_stream_trending_movies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the ten most-rated movies in seven-day windows that slide by one day."""
    job = TrendingMovies(spark, output_dir or new_scratch_path(spark, "trending"))
    return job.replay(read_table(spark, data_dir, "rating_feed")).result()


def run_stream_rating_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each user's streamed ratings, splitting on gaps longer than 30 minutes."""
    job = RatingSessions(spark, output_dir or new_scratch_path(spark, "sessions"))
    return job.replay(read_table(spark, data_dir, "rating_feed")).result()
