"""Column expressions for ratings, rating aggregates and the movie catalog's genre flags."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelrank.functions.dates import SECONDS_PER_DAY
from reelrank.schemas import GENRES, MAX_RATING, MIN_RATING

# Maximum number of seconds that a rating's event time may lag or lead its arrival time.
MAX_SECONDS_LATE = SECONDS_PER_DAY
MAX_SECONDS_EARLY = 300


def is_counted() -> Column:
    """Check whether a row counts toward a movie's average: `item_id` and `rating` are non-null."""
    return F.col("item_id").isNotNull() & F.col("rating").isNotNull()


def is_valid_rating() -> Column:
    """Check whether the rating is within the site's rating scale."""
    return F.col("rating").between(MIN_RATING, MAX_RATING)


def is_valid() -> Column:
    """Check whether a row is a usable preference signal: non-null ids and an in-range rating."""
    return (
        F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & is_valid_rating()
    )


def is_late() -> Column:
    """Check whether a rating arrived more than a day after its event time."""
    return F.col("timestamp") < F.unix_seconds("received_at") - MAX_SECONDS_LATE


def is_early() -> Column:
    """Check whether event time is ahead of arrival time by more than the allowed clock skew."""
    return F.col("timestamp") > F.unix_seconds("received_at") + MAX_SECONDS_EARLY


def is_timely() -> Column:
    """Check whether a rating's event time is reliable for windowing and sessionization."""
    return ~is_late() & ~is_early()


def average_rating() -> Column:
    """Return `rating_sum` divided by `count_rating`, or null if there are no ratings.

    Both are exact integers, so equal means compare equal regardless of partitioning.
    """
    return F.try_divide("rating_sum", "count_rating").alias("avg_rating")


def flagged_genres(genres: Sequence[str] = GENRES) -> Column:
    """Return an array of the genres whose flag is 1 for a movie, in column order."""
    return F.array_compact(
        F.array(*(F.when(F.col(genre) == 1, genre) for genre in genres))
    )
