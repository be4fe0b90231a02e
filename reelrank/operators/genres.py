"""Reshape the catalogue's genre flag columns into rows, bitmasks and arrays."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.schemas import GENRES


def unpivot_genre_flags(
    movies: DataFrame, keep: Sequence[str], genres: Sequence[str] = GENRES
) -> DataFrame:
    """Unpivot the genre columns into `genre` and `flag`, retaining the `keep` columns."""
    return movies.unpivot(list(keep), list(genres), "genre", "flag")


def explode_genres(
    movies: DataFrame, keep: Sequence[str], genres: Sequence[str] = GENRES
) -> DataFrame:
    """Return one row per movie row and genre flag equal to 1. Duplicate movies are preserved."""
    return (
        unpivot_genre_flags(movies, keep, genres)
        .filter(F.col("flag") == 1)
        .drop("flag")
    )


def item_genres(movies: DataFrame) -> DataFrame:
    """Return the distinct (`item_id`, `genre`) pairs across all of each item's catalogue rows."""
    movies_with_id = movies.filter(F.col("id").isNotNull()).withColumnRenamed(
        "id", "item_id"
    )
    return explode_genres(movies_with_id, ["item_id"]).distinct()


def genre_masks(movies: DataFrame) -> DataFrame:
    """Return one `genre_mask` per `item_id` that has a genre; bit n represents `GENRES[n]`.

    Joining this to the ratings adds a single integer column and causes no row fan-out.
    """
    mask_sql = " + ".join(
        f"if({genre} = 1, {1 << bit}, 0)" for bit, genre in enumerate(GENRES)
    )
    return (
        movies.filter(F.col("id").isNotNull())
        .groupBy(F.col("id").alias("item_id"))
        .agg(F.bit_or(F.expr(mask_sql)).alias("genre_mask"))
        .filter(F.col("genre_mask") != 0)
    )


def genre_bit(genre: str) -> Column:
    """Return a column that is 1 if the genre's bit is set in `genre_mask`, otherwise 0."""
    return F.expr(f"bit_get(genre_mask, {GENRES.index(genre)})")


def genre_lists(movies: DataFrame) -> DataFrame:
    """Return a sorted `genres` array for each `item_id` that has at least one genre."""
    genre_names = F.filter(
        F.lit(list(GENRES)), lambda _, bit: F.bit_get("genre_mask", bit) == 1
    )
    return genre_masks(movies).select(
        "item_id", F.sort_array(genre_names).alias("genres")
    )
