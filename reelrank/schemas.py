"""Input and output file schemas, and site-wide constants."""

from collections.abc import Sequence

from pyspark.sql.types import StructType

# Genre flag columns, in the order they appear in a movie file.
GENRES = (
    "unknown",
    "action",
    "adventure",
    "animation",
    "children",
    "comedy",
    "crime",
    "documentary",
    "drama",
    "fantasy",
    "film_noir",
    "horror",
    "musical",
    "mystery",
    "romance",
    "sci_fi",
    "thriller",
    "war",
    "western",
)

# String fields that precede the genre flags in a movie file.
MOVIE_FIELDS = ("id", "title", "release_date", "video_release_date", "imdb_url")

# Input file names for ratings, movies and users.
RATINGS_FILE = "u.data"
MOVIES_FILE = "u.item"
USERS_FILE = "u.user"

# Bounds of the rating scale, and the minimum rating that counts as a like.
MIN_RATING = 1
MAX_RATING = 5
LIKE_THRESHOLD = 4

# Minimum rating count for a movie to be ranked, and decimal places in published averages.
MIN_REVIEWS = 50
PRECISION = 4

# Minimum rating count for a user to be considered active.
MIN_USER_RATINGS = 20


def _build_schema(**column_types: str) -> StructType:
    schema = StructType()
    for name, data_type in column_types.items():
        schema.add(name, data_type)
    return schema


RATINGS = _build_schema(
    user_id="string", item_id="string", rating="integer", timestamp="long"
)
USERS = _build_schema(
    id="string", age="integer", gender="string", occupation="string", zip_code="string"
)
RATING_FEED = _build_schema(
    rating_id="long",
    user_id="string",
    item_id="string",
    rating="integer",
    timestamp="long",
    received_at="timestamp",
)
SCORED_MOVIES = _build_schema(title="string", genre="string", avg_rating="double")
EXPORTED_RATINGS = _build_schema(title="string", genre="string", rating="integer")


def movie_schema(genres: Sequence[str] = GENRES) -> StructType:
    """Return the movie file schema: the string fields, then one integer flag per genre."""
    return _build_schema(
        **dict.fromkeys(MOVIE_FIELDS, "string"), **dict.fromkeys(genres, "integer")
    )
