"""Connected components, k-core and PageRank centrality of the user-movie graph.

Only valid ratings create edges, and repeated ratings count as a single edge.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.ratings import is_valid
from reelrank.operators.graphs import find_connected_components, compute_k_core_degrees
from reelrank.operators.joins import skew_join
from reelrank.operators.link_graph import LinkGraph
from reelrank.operators.link_tiles import Model, Rule
from reelrank.operators.totals import liked_links, rated_links
from reelrank.scratch import materialize
from reelrank.sources.tables import read_table


def dense_rating_core(ratings: DataFrame, min_degree: int = 10) -> DataFrame:
    """Return the users and movies in the rating graph's k-core, where k is `min_degree`."""
    user = F.concat(F.lit("u"), "user_id")
    movie = F.concat(F.lit("m"), "item_id")
    edges = rated_links(ratings).select(
        F.stack(F.lit(2), user, movie, movie, user).alias("node", "neighbour")
    )
    return compute_k_core_degrees(edges, min_degree).select(
        F.when(F.col("node").startswith("u"), "user").otherwise("movie").alias("kind"),
        F.substr("node", F.lit(2)).alias("id"),
        F.col("degree").alias("link_count"),
    )


def rating_graph_components(ratings: DataFrame) -> DataFrame:
    """Return each rated movie's connected component, labelled by minimum movie id, and its size.

    Each user is contracted into their lowest-id movie, which is linked to all their other movies.
    This gives the same connectivity as linking every pair, with only one edge per rating.
    """
    valid = ratings.filter(is_valid())
    user_min_items = materialize(
        valid.groupBy("user_id").agg(F.min("item_id").alias("low")), "anchors"
    )
    edges = skew_join(valid, user_min_items, "user_id").select(
        F.col("item_id").alias("high"), "low"
    )
    roots = find_connected_components(edges.filter(F.col("high") != F.col("low")))

    # The union covers every movie: each is either some user's minimum or linked to a lower id.
    movies = (
        user_min_items.select("low", "low", F.lit(1))
        .union(roots.select("node", "root", F.lit(0)))
        .toDF("item_id", "component", "users")
        .groupBy("item_id")
        .agg(F.min("component").alias("component"), F.sum("users").alias("users"))
    )
    component_sizes = movies.groupBy("component").agg(
        F.count("*").alias("movie_count"), F.sum("users").alias("user_count")
    )
    return skew_join(movies, component_sizes, "component").select(
        "item_id", "component", "movie_count", "user_count"
    )


def movie_centrality(
    ratings: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank for liked movies using a movie-user-movie random walk over likes."""
    inverse_degree = 1 / F.count("*")
    # Scores keep a mean of 1 while iterating and are normalised by the movie count at the end.
    pagerank_model = Model(
        start=inverse_degree,
        user=Rule(F.lit(0), inverse_degree),
        item=Rule((1 - damping) * inverse_degree, damping * inverse_degree),
        uses=F.lit(True),
    )
    with LinkGraph(materialize(liked_links(ratings), "likes")) as graph:
        movies = graph.alternate({"per_fan": pagerank_model}, iterations)
        return graph.with_ids("item", movies).select(
            "item_id",
            F.col("degree").alias("fan_count"),
            (F.col("per_fan") * F.col("degree") / movies.count()).alias("score"),
        )


def run_dense_rating_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users and movies in the 10-core of the rating graph."""
    return dense_rating_core(read_table(spark, data_dir, "ratings"))


def run_rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of movies linked by shared raters."""
    return rating_graph_components(read_table(spark, data_dir, "ratings"))


def run_movie_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score movies by PageRank centrality in the graph of likes."""
    return movie_centrality(read_table(spark, data_dir, "ratings"))
