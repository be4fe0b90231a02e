"""Incremental refresh of the top movies per genre, without rescanning historical ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.ratings import average_rating, is_counted
from reelrank.operators.genres import item_genres
from reelrank.operators.ranking import filter_best_rated
from reelrank.operators.totals import (
    roll_up_totals,
    filter_by_min_reviews,
    aggregate_ratings,
)
from reelrank.plans.upkeep.arrivals import process_new_files
from reelrank.schemas import MIN_REVIEWS
from reelrank.scratch import new_scratch_path
from reelrank.sinks.batch_table import BatchTable
from reelrank.sources.tables import read_tables


class IncrementalRanking:
    """Incrementally maintained top movies per genre, stored under `path`.

    `totals` holds the rating count and sum per movie, the only history the ranking needs.
    `taken` holds the feed ratings already ingested and is used to deduplicate across batches.
    `winners` holds the published results.
    """

    def __init__(self, spark: SparkSession, path: str, min_reviews: int = MIN_REVIEWS):
        self.min_reviews = min_reviews
        self.taken = BatchTable(
            spark, f"{path}/taken", "rating_id bigint, item_id string, rating int"
        )
        self.totals = BatchTable(
            spark,
            f"{path}/totals",
            "item_id string, count_rating bigint, rating_sum bigint",
            key=["item_id"],
            merge=lambda totals: roll_up_totals(totals, "item_id"),
        )
        self.winners = BatchTable(
            spark,
            f"{path}/winners",
            "genre string, item_id string, avg_rating double, count_rating bigint",
        )

    def load(self, ratings: DataFrame) -> None:
        """Initialize the totals from historical ratings. No-op if already loaded."""
        self.totals.replace(
            "history", aggregate_ratings(ratings.filter(is_counted()), "item_id")
        )

    def take_in(self, batch_id: str, feed: DataFrame) -> None:
        """Add a batch of ratings to the totals, skipping any that were already ingested."""
        ratings = (
            feed.filter(is_counted())
            .select("rating_id", "item_id", "rating")
            .distinct()
        )
        # Ids increase over time, so this range filter lets the scan skip most earlier data.
        min_id, max_id = feed.agg(F.min("rating_id"), F.max("rating_id")).first()
        ingested = self.taken.read().filter(F.col("rating_id").between(min_id, max_id))
        self.taken.add(batch_id, ratings.join(ingested, "rating_id", "left_anti"))

        # Also recovers batches that an interrupted run ingested but did not aggregate.
        aggregated_batches = set(self.totals.batches())
        for batch in self.taken.batches():
            if batch not in aggregated_batches:
                self.totals.add(
                    batch, aggregate_ratings(self.taken.read_batch(batch), "item_id")
                )

    def publish(self, movies: DataFrame) -> None:
        """Recompute and replace the published winners from the current totals and catalogue."""
        candidates = filter_by_min_reviews(self.totals.read(), self.min_reviews).join(
            item_genres(movies), "item_id"
        )
        batch_id = f"{self.published_version() + 1}_from_{self.totals.version()}"
        self.winners.replace(batch_id, filter_best_rated(candidates, "genre"))

    def published_version(self) -> int:
        """Return the latest published version, or 0 if nothing has been published."""
        return self.winners.version()

    def changes_since(self, version: int) -> DataFrame:
        """Label winners `kept`, `entered` or `left` relative to an earlier `published_version`."""
        previous = self.winners.read(version).select(
            "genre", "item_id", F.lit(True).alias("won")
        )
        current = self.winners.read().select(
            "genre", "item_id", F.lit(True).alias("wins")
        )
        change_type = (
            F.when(F.col("won") & F.col("wins"), "kept")
            .when(F.col("wins"), "entered")
            .otherwise("left")
        )
        return (
            previous.join(current, ["genre", "item_id"], "full")
            .join(self._averages(version, "old_avg"), "item_id", "left")
            .join(
                self._averages(self.published_version(), "new_avg"), "item_id", "left"
            )
            .select(
                "genre", "item_id", change_type.alias("change"), "old_avg", "new_avg"
            )
        )

    def _averages(self, version: int, alias: str) -> DataFrame:
        totals_version = (
            int(self.winners.batches()[version - 1].rpartition("_")[2])
            if version
            else 0
        )
        return self.totals.read(totals_version).select(
            "item_id", average_rating().alias(alias)
        )


def run_refresh_top_movies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new feed files into the totals, republish the winners and return the changes."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    path = output_dir or new_scratch_path(spark, "ranking")
    ranking = IncrementalRanking(spark, path)
    if not ranking.published_version():
        ranking.load(ratings)
        ranking.publish(movies)
    previous_version = ranking.published_version()
    process_new_files(
        spark, data_dir, "rating_feed", "received_at", f"{path}/files", ranking.take_in
    )
    ranking.publish(movies)
    return ranking.changes_since(previous_version)
