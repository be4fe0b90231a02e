"""Denormalized fact table that joins each rating to its user and movie attributes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.dates import unix_to_timestamp
from reelrank.operators.spread import KeyPartitioner
from reelrank.schemas import GENRES
from reelrank.scratch import new_scratch_path
from reelrank.sources.tables import read_tables

USER_ATTRIBUTES = ("age", "gender", "occupation", "zip_code")
MOVIE_ATTRIBUTES = ("title", "release_date")


def rating_facts(ratings: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """Return one row per row of `ratings`, even if `movies` or `users` has duplicate ids.

    An attribute is null if an id has conflicting values for it. A movie's genres are the union
    of the genres across its rows.
    """
    genre_cols = (F.when(F.bool_or(F.col(genre) == 1), genre) for genre in GENRES)
    user_dim = users.groupBy(F.col("id").alias("user_id")).agg(
        F.lit(True).alias("known_user"), *_unique_values_or_null(USER_ATTRIBUTES)
    )
    movie_dim = movies.groupBy(F.col("id").alias("item_id")).agg(
        F.lit(True).alias("known_movie"),
        *_unique_values_or_null(MOVIE_ATTRIBUTES),
        F.concat_ws(",", *genre_cols).alias("genres"),
    )
    row_count = ratings.count()
    by_user = KeyPartitioner(ratings, "user_id", row_count)
    by_item = KeyPartitioner(ratings, "item_id", row_count)
    joined = by_item.join(by_user.join(ratings, user_dim, "left"), movie_dim, "left")
    return joined.fillna(
        {"known_user": False, "known_movie": False, "genres": ""}
    ).select(
        "user_id",
        "item_id",
        "rating",
        unix_to_timestamp(F.col("timestamp")).alias("rated_at"),
        "known_user",
        *USER_ATTRIBUTES,
        "known_movie",
        *MOVIE_ATTRIBUTES,
        "genres",
    )


def _unique_values_or_null(columns: Sequence[str]) -> list[Column]:
    return [
        F.when(F.min(name) == F.max(name), F.min(name)).alias(name) for name in columns
    ]


def run_rating_facts_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the fact table of ratings enriched with user demographics and movie attributes."""
    path = output_dir or new_scratch_path(spark, "rating-facts")
    facts = rating_facts(*read_tables(spark, data_dir, "ratings", "movies", "users"))
    facts.write.parquet(path, mode="overwrite")
    return spark.read.schema(facts.schema).parquet(path)
