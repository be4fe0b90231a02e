"""Run a streaming job on the files that arrive in a folder, resuming where it last stopped."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from reelrank.session import get_session
from reelrank.sources.tables import read_tables
from reelrank.streaming.activity import (
    HourlyGenreRatings,
    RatingSessions,
    TrendingMovies,
)
from reelrank.streaming.feed import read_feed
from reelrank.streaming.loading import start_rating_load
from reelrank.streaming.rankings import CurrentAverages, LiveTopMovies, ThresholdAlerts
from reelrank.streaming.routing import FeedRouter

FILE_LOAD_JOB = "stream_load_ratings"

# Maps each feed job's name to its class and the static tables it requires.
FEED_JOBS = {
    "stream_route_feed": (FeedRouter, []),
    "stream_top_movies": (LiveTopMovies, ["movies"]),
    "stream_current_movie_averages": (CurrentAverages, []),
    "stream_threshold_alerts": (ThresholdAlerts, ["ratings"]),
    "stream_hourly_genre_ratings": (HourlyGenreRatings, ["movies"]),
    "stream_trending_movies": (TrendingMovies, []),
    "stream_rating_sessions": (RatingSessions, []),
}


def main(argv: Sequence[str], spark: SparkSession | None = None) -> None:
    """Run the `follow` command."""
    parser = argparse.ArgumentParser(prog="reelrank follow", description=__doc__)
    parser.add_argument("job", choices=[FILE_LOAD_JOB, *FEED_JOBS])
    parser.add_argument(
        "--inbox",
        required=True,
        help=f"gets the feed's Parquet files; for {FILE_LOAD_JOB}, deliveries",
    )
    parser.add_argument(
        "--output-dir", required=True, help="gets the tables and the checkpoint"
    )
    parser.add_argument(
        "--data-dir", help="folder with the stored tables, if the job uses any"
    )
    parser.add_argument(
        "--interval", help="such as '1 minute'; without it, catch up and stop"
    )
    args = parser.parse_args(argv)
    job_class, tables = FEED_JOBS.get(args.job, (None, []))
    if tables and not args.data_dir:
        parser.error(f"{args.job} needs --data-dir for the table {', '.join(tables)}")

    spark = spark or get_session(f"reelrank-{args.job}")
    if args.job == FILE_LOAD_JOB:
        query = start_rating_load(spark, args.inbox, args.output_dir, args.interval)
    else:
        job = job_class(
            spark, args.output_dir, *read_tables(spark, args.data_dir, *tables)
        )
        query = job.start(read_feed(spark, args.inbox), args.interval)
    query.awaitTermination()
