"""Genre prediction for unlabelled movies.

A movie's features are its raters and title tokens. Training on the labelled movies gives each
feature an offset per genre: how far the genre's rate among its movies exceeds the base rate. The
predicted genre maximises the prior plus the weighted mean offset of the movie's features. The
feature count grows with the user count, so offsets are joined as a table, not broadcast as a vector.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.joins import skew_join
from reelrank.operators.totals import rated_links
from reelrank.plans.learning.splits import is_test_id
from reelrank.schemas import GENRES
from reelrank.scratch import materialize_with_metrics
from reelrank.sources.tables import read_tables

LABELS = tuple(genre for genre in GENRES if genre != "unknown")

# Weight of each feature kind relative to the priors. Raters are far more predictive than titles.
FEATURE_WEIGHTS = {"rater": 6.0, "word": 1.5}
# Smoothing pseudo-counts that shrink the offsets of rare features and movies with few features.
FEATURE_DAMPING = 6.0
MOVIE_DAMPING = 2.0


def predict_genres(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return a `predicted_genre` for unlabelled movies and a 20% holdout of labelled movies."""
    catalogue, priors = materialize_with_metrics(
        _catalogue(movies),
        "labels",
        **{label: F.zeroifnull(F.avg(label)) for label in LABELS},
    )
    # Compute base rates over movie-feature pairs. Popular movies appear in far more pairs and
    # would otherwise bias every feature toward their genres.
    features, base_rates = materialize_with_metrics(
        skew_join(_extract_features(ratings, movies), catalogue, "id"),
        "clues",
        **{
            f"{kind}_{label}": F.zeroifnull(
                F.avg(F.when(F.col("kind") == kind, F.col(label)))
            )
            for kind in FEATURE_WEIGHTS
            for label in LABELS
        },
    )

    def smoothed_offset(label: str) -> Column:
        base_rate = _value_by_feature_kind(
            {kind: base_rates[f"{kind}_{label}"] for kind in FEATURE_WEIGHTS}
        )
        return (
            (F.sum(label) - F.count("*") * base_rate) / (F.count("*") + FEATURE_DAMPING)
        ).alias(label)

    is_target = ~F.col("is_training")
    feature_offsets = (
        features.filter("is_training")
        .groupBy("kind", "clue")
        .agg(*map(smoothed_offset, LABELS))
    )
    weight = _value_by_feature_kind(FEATURE_WEIGHTS) / (F.count("*") + MOVIE_DAMPING)
    movie_offsets = (
        skew_join(
            features.filter(is_target).select("id", "kind", "clue"),
            feature_offsets,
            ["kind", "clue"],
        )
        .groupBy("id", "kind")
        .agg(*((F.sum(label) * weight).alias(label) for label in LABELS))
        .groupBy("id")
        .agg(*(F.sum(label).alias(label) for label in LABELS))
    )
    scores = F.array(*(priors[label] + F.zeroifnull(label) for label in LABELS))
    best_index = F.array_position("scores", F.array_max("scores")).cast("int")
    return (
        catalogue.filter(is_target)
        .select("id", "held_out")
        .join(movie_offsets, "id", "left")
        .withColumn("scores", scores)
        .select(
            "id",
            "held_out",
            F.element_at(F.lit(list(LABELS)), best_index).alias("predicted_genre"),
        )
    )


def _value_by_feature_kind(values: dict[str, float]) -> Column:
    return F.when(F.col("kind") == "rater", values["rater"]).otherwise(values["word"])


def _catalogue(movies: DataFrame) -> DataFrame:
    """Return split flags and binary labels per movie id. Labels are null outside the training set."""
    label_aggs = (
        F.max(F.col(label).eqNullSafe(1).cast("int")).alias(label) for label in LABELS
    )
    flags = movies.filter(F.col("id").isNotNull()).groupBy("id").agg(*label_aggs)
    is_labelled = F.greatest(*LABELS) == 1
    is_test = is_test_id(F.col("id"))
    return flags.withColumns(
        {"held_out": is_labelled & is_test, "is_training": is_labelled & ~is_test}
    ).withColumns(
        {label: F.when(F.col("is_training"), F.col(label)) for label in LABELS}
    )


def _extract_features(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    raters = rated_links(ratings).select("item_id", F.lit("rater"), "user_id")
    title_words = F.regexp_extract_all(F.lower("title"), F.lit(r"[\p{L}\p{M}]+"), 0)
    words = movies.select("id", F.lit("word"), F.explode(title_words)).distinct()
    return raters.union(words).toDF("id", "kind", "clue")


def run_predict_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a genre for unlabelled movies from their titles and raters."""
    return predict_genres(*read_tables(spark, data_dir, "ratings", "movies"))
