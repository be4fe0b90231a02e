"""Clustering of active users into audience segments by the genres they rate."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.genres import genre_bit, genre_masks
from reelrank.operators.spread import KeyPartitioner
from reelrank.operators.totals import rated_links
from reelrank.schemas import GENRES, MIN_USER_RATINGS
from reelrank.scratch import materialize_with_metrics, new_scratch_path
from reelrank.sources.tables import read_tables


def build_taste_profiles(
    ratings: DataFrame, movies: DataFrame, min_items: int = MIN_USER_RATINGS
) -> DataFrame:
    """Compute each active user's `item_count` and `profile`, the share of their movies per genre."""
    row_count = ratings.count()
    by_item = KeyPartitioner(ratings, "item_id", row_count)
    by_user = KeyPartitioner(ratings, "user_id", row_count)
    with_masks = by_item.join(rated_links(ratings), genre_masks(movies), "left")
    counts = {genre: (F.sum, genre_bit(genre)) for genre in GENRES}
    shares = (F.zeroifnull(genre) / F.col("item_count") for genre in GENRES)
    return (
        by_user.aggregate(with_masks, item_count=(F.sum, F.lit(1)), **counts)
        .filter(F.col("item_count") >= min_items)
        .select("user_id", "item_count", F.array(*shares).alias("profile"))
    )


def cluster_users_by_taste(
    ratings: DataFrame, movies: DataFrame, summary_dir: str, k: int = 8, seed: int = 1
) -> DataFrame:
    """Return each active user's k-means `cluster` and their `distance` from its centroid.

    Each cluster's `user_count` and mean share per genre are written to `summary_dir`.
    """
    profiles, metrics = materialize_with_metrics(
        build_taste_profiles(ratings, movies), "profiles", users=F.count("*")
    )
    if metrics.users:
        features = profiles.withColumn("features", array_to_vector(F.col("profile")))
        assignments = (
            KMeans(k=k, seed=seed, predictionCol="cluster")
            .fit(features)
            .transform(features)
        )
    else:
        assignments = profiles.withColumn("cluster", F.lit(0))

    # Recompute the centroids, since the model's are the means of its second-to-last assignment.
    means = (
        F.avg(F.col("profile")[index]).alias(genre)
        for index, genre in enumerate(GENRES)
    )
    summary = assignments.groupBy("cluster").agg(
        F.count("*").alias("user_count"), *means
    )
    summary.write.parquet(summary_dir, mode="overwrite")
    # Safe to broadcast: the summary has at most k rows.
    centroids = F.broadcast(
        ratings.sparkSession.read.schema(summary.schema).parquet(summary_dir)
    )
    squared_diffs = (
        (F.col("profile")[index] - F.col(genre)) ** 2
        for index, genre in enumerate(GENRES)
    )
    return assignments.join(centroids, "cluster").select(
        "user_id", "item_count", "cluster", F.sqrt(sum(squared_diffs)).alias("distance")
    )


def run_taste_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster active users into eight audience segments by the genres they rate."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    return cluster_users_by_taste(
        ratings, movies, output_dir or new_scratch_path(spark, "audiences")
    )
