"""Cold-start like prediction from demographics, for users with no ratings."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.users import age_decade
from reelrank.operators.genres import genre_lists
from reelrank.operators.joins import skew_join
from reelrank.operators.totals import user_item_pairs
from reelrank.plans.learning.splits import is_test_id
from reelrank.schemas import LIKE_THRESHOLD
from reelrank.scratch import materialize, new_scratch_path
from reelrank.sources.tables import read_tables

# Feature hashing keeps the model size fixed regardless of the cardinality of `occupation`.
HASHED_FEATURES = 4096
# Smoothing pseudo-count added to each movie's likes and dislikes.
PRIOR_VOTES = 2.0
# Bin width for log odds. Examples with the same features, bin and label collapse into one
# weighted row, so the cost of a training iteration does not grow with the number of ratings.
LOG_ODDS_STEP = 0.25


@dataclass(frozen=True)
class LikeModel:
    """Logistic regression on a movie's log odds of a like and demographic-genre feature crosses."""

    reception: DataFrame
    classifier: LogisticRegressionModel

    @classmethod
    def fit(cls, pairs: DataFrame, movies: DataFrame, users: DataFrame) -> Self:
        """Train on rows with `user_id`, `item_id` and the boolean label `liked`."""
        liked = F.col("liked")
        vote_counts = materialize(
            pairs.groupBy("item_id").agg(
                F.count_if(liked).alias("likes"), F.count_if(~liked).alias("dislikes")
            ),
            "reception",
        )
        # Leave-one-out encoding: exclude each pair's own vote to avoid target leakage.
        own_vote = liked.cast("int")
        log_odds = _log_odds(
            F.col("likes") - own_vote, F.col("dislikes") - (1 - own_vote)
        )
        binned_log_odds = (F.rint(log_odds / LOG_ODDS_STEP) * LOG_ODDS_STEP).alias(
            "log_odds"
        )
        examples = (
            _enrich_pairs(pairs, vote_counts, movies, users)
            .groupBy("profile", "genres", binned_log_odds, own_vote.alias("label"))
            .agg(F.count("*").alias("weight"))
        )
        # Add one neutral example per class so that fitting works on empty or single-class input.
        neutral_examples = pairs.sparkSession.range(2, numPartitions=1).select(
            F.array(), F.array(), F.lit(0.0), "id", F.lit(1)
        )
        examples = _with_features(examples.union(neutral_examples)).select(
            "features", "label", "weight"
        )
        regression = LogisticRegression(
            weightCol="weight", maxIter=15, regParam=1e-4, standardization=False
        )
        return cls(vote_counts, regression.fit(materialize(examples, "examples")))

    def predict(
        self, pairs: DataFrame, movies: DataFrame, users: DataFrame
    ) -> DataFrame:
        """Add the `probability` of a like to rows with `user_id` and `item_id`."""
        enriched = _enrich_pairs(pairs, self.reception, movies, users).withColumn(
            "log_odds", _log_odds(F.col("likes"), F.col("dislikes"))
        )
        return self.classifier.transform(_with_features(enriched)).select(
            *pairs.columns,
            vector_to_array(F.col("probability"))[1].alias("probability"),
        )

    def save(self, path: str) -> None:
        """Save the model to `path`, overwriting any existing model."""
        self.reception.write.parquet(f"{path}/reception", mode="overwrite")
        self.classifier.write().overwrite().save(f"{path}/classifier")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the model saved at `path`."""
        vote_counts = spark.read.parquet(f"{path}/reception")
        return cls(vote_counts, LogisticRegressionModel.load(f"{path}/classifier"))


def _log_odds(likes: Column, dislikes: Column) -> Column:
    return F.log((likes + PRIOR_VOTES) / (dislikes + PRIOR_VOTES))


def _enrich_pairs(
    pairs: DataFrame, vote_counts: DataFrame, movies: DataFrame, users: DataFrame
) -> DataFrame:
    """Add the movie's vote counts and `genres` and the user's `profile`, where available."""
    demographics = {
        "gender": F.upper("gender"),
        "job": F.trim("occupation"),
        "age": age_decade(F.col("age")),
    }
    profile_tokens = (
        F.concat(F.lit(f"{name}="), F.min(value))
        for name, value in demographics.items()
    )
    profiles = users.groupBy(F.col("id").alias("user_id")).agg(
        F.array_compact(F.array(*profile_tokens)).alias("profile")
    )
    items = vote_counts.join(genre_lists(movies), "item_id", "full")
    enriched = skew_join(
        skew_join(pairs, items, "item_id", "left"), profiles, "user_id", "left"
    )
    return enriched.fillna(0, ["likes", "dislikes"])


def _with_features(enriched: DataFrame) -> DataFrame:
    """Add a `features` vector of `log_odds` and the hashed profile-genre feature crosses."""

    def append_wildcard(col_name: str) -> Column:
        return F.array_append(F.coalesce(col_name, F.array()), "any")

    feature_crosses = F.transform(
        append_wildcard("profile"),
        lambda token: F.transform(
            append_wildcard("genres"), lambda genre: F.concat_ws("|", token, genre)
        ),
    )
    hashing_tf = HashingTF(
        inputCol="traits", outputCol="hashed", numFeatures=HASHED_FEATURES
    )
    assembler = VectorAssembler(inputCols=["log_odds", "hashed"], outputCol="features")
    with_crosses = enriched.withColumn("traits", F.flatten(feature_crosses))
    return assembler.transform(hashing_tf.transform(with_crosses))


def predict_new_user_likes(
    ratings: DataFrame, movies: DataFrame, users: DataFrame, model_dir: str
) -> DataFrame:
    """Hold out 20% of users, train on the rest and score all held-out user-item pairs."""
    liked = (F.col("mean_rating") >= LIKE_THRESHOLD).alias("liked")
    pairs = materialize(
        user_item_pairs(ratings).select("user_id", "item_id", liked), "pairs"
    )
    is_test = is_test_id(F.col("user_id"))
    LikeModel.fit(pairs.filter(~is_test), movies, users).save(model_dir)
    model = LikeModel.load(ratings.sparkSession, model_dir)
    return model.predict(pairs.filter(is_test), movies, users)


def run_predict_new_user_likes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict likes for cold-start users from demographics and movie data."""
    tables = read_tables(spark, data_dir, "ratings", "movies", "users")
    return predict_new_user_likes(
        *tables, output_dir or new_scratch_path(spark, "like-model")
    )
