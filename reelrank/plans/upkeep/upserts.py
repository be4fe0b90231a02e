"""Upserts into the current ratings and movie catalogue tables.

Conflicts are resolved by row values, never by merge order, so batches may arrive out of order,
overlap or be redelivered.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.ratings import flagged_genres, is_valid
from reelrank.operators.ranking import deduplicate_by_max
from reelrank.plans.upkeep.arrivals import process_new_files
from reelrank.schemas import MOVIE_FIELDS, RATINGS
from reelrank.scratch import new_scratch_path
from reelrank.sinks.batch_table import BatchTable
from reelrank.sources.tables import TABLE_SCHEMAS, read_table

INITIAL_LOAD = "initial"


class CurrentRatings:
    """The latest valid rating for each user and movie.

    Keeps the row with the greatest timestamp, with nulls ranked lowest. Ties go to the higher
    `rating_id`, so feed ratings take precedence over base ratings, which have no id. Ties among
    base ratings go to the higher rating.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{RATINGS.toDDL()}, rating_id bigint"
        self.table = BatchTable(
            spark, path, schema, ["user_id", "item_id"], self._latest
        )

    def load(self, ratings: DataFrame) -> None:
        """Initialize the table from the base ratings. No-op if already loaded."""
        base_ratings = ratings.filter(is_valid()).withColumn(
            "rating_id", F.lit(None).cast("long")
        )
        self.table.replace(INITIAL_LOAD, self._latest(base_ratings))

    def merge(self, batch_id: str, feed: DataFrame) -> None:
        """Upsert the batch's valid ratings by `(user_id, item_id)`."""
        self.table.add(batch_id, self._latest(feed.filter(is_valid())))

    def read(self) -> DataFrame:
        """Return the current ratings with an `origin` column of `base` or `feed`."""
        origin = F.when(F.col("rating_id").isNull(), "base").otherwise("feed")
        return self.table.read().select(*RATINGS.names, origin.alias("origin"))

    @staticmethod
    def _latest(df: DataFrame) -> DataFrame:
        return deduplicate_by_max(
            df, ["user_id", "item_id"], ["timestamp", "rating_id", "rating"]
        )


class Catalogue:
    """Movie catalogue table that supports inserts, updates and deletes.

    The latest update for an id replaces all of its rows. Deletes are stored as tombstones, so a
    late-arriving older update cannot restore a deleted movie. Rows with no updates stay as loaded.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = BatchTable(
            spark, path, TABLE_SCHEMAS["movie_updates"], ["id"], self._deciding
        )

    def load(self, movies: DataFrame) -> None:
        """Initialize the table from a full catalogue. No-op if already loaded."""
        default_metadata = {
            "update_id": F.lit(None).cast("long"),
            "changed_at": F.lit(None).cast("timestamp"),
            "deleted": F.lit(False),
        }
        self.table.replace(INITIAL_LOAD, movies.withColumns(default_metadata))

    def merge(self, batch_id: str, updates: DataFrame) -> None:
        """Apply a batch of updates."""
        self.table.add(batch_id, self._deciding(updates))

    def read(self) -> DataFrame:
        """Return non-deleted movies with all catalogue columns and the last `update_id`, if any."""
        return self.table.read().filter(~F.col("deleted")).drop("changed_at", "deleted")

    @staticmethod
    def _deciding(df: DataFrame) -> DataFrame:
        return deduplicate_by_max(df, ["id"], ["changed_at", "update_id"])


def run_upsert_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new feed files into the current ratings table, one batch at a time."""
    path = output_dir or new_scratch_path(spark, "current-ratings")
    current = CurrentRatings(spark, path)
    current.load(read_table(spark, data_dir, "ratings"))
    process_new_files(
        spark, data_dir, "rating_feed", "received_at", f"{path}/files", current.merge
    )
    return current.read()


def run_upsert_movies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply new inserts, updates and deletes to the stored catalogue, one batch at a time."""
    path = output_dir or new_scratch_path(spark, "catalogue")
    catalogue = Catalogue(spark, path)
    catalogue.load(read_table(spark, data_dir, "movies"))
    process_new_files(
        spark, data_dir, "movie_updates", "changed_at", f"{path}/files", catalogue.merge
    )
    genres = F.array_join(flagged_genres(), ",").alias("genres")
    return catalogue.read().select(*MOVIE_FIELDS, genres, "update_id")
