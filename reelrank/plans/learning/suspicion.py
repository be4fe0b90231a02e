"""Detect anomalous or coordinated rating activity and recompute genre rankings without it.

There is no labelled abuse data, so the model is an unsupervised baseline fitted on all
accounts. It counts each account's ratings for four behaviour signals:

* `repeats`: repeat ratings of the same movie, as on a shared or scripted account;
* `one_day`: ratings on the account's busiest day;
* `bursts`: ratings that are part of a rating burst on a movie;
* `dissent`: ratings two or more stars from the movie's average.

Behaviour varies between users, so each signal has a fitted rate and between-account variance.
An account's `surprise` is the total base-10 surprisal of its counts under that model and of its
`lookalike` and `unregistered` flags. An account is suspicious if it has any lookalike, or if its
surprisal is too high to be plausibly explained by chance.

Most accounts in a burst take part in only that one, which is not anomalous at the account level.
Each burst is therefore also tested as a group, by its deviation from the movie's baseline rating.
"""

import math

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.dates import utc_date
from reelrank.functions.ratings import is_valid
from reelrank.operators.genres import item_genres
from reelrank.operators.joins import skew_join
from reelrank.operators.ranking import top_k_by_dense_rank
from reelrank.operators.spread import KeyPartitioner
from reelrank.operators.totals import (
    count_by,
    item_averages,
    aggregate_by_user_item,
    aggregate_ratings,
)
from reelrank.plans.insights.movies import rating_bursts
from reelrank.plans.network.lookalikes import find_lookalike_groups
from reelrank.schemas import MIN_REVIEWS
from reelrank.scratch import materialize, materialize_with_metrics, new_scratch_path
from reelrank.sources.tables import read_tables

BEHAVIOUR_SIGNALS = ("repeats", "one_day", "bursts", "dissent")
ACCOUNT_FLAGS = ("lookalike", "unregistered")

OUTLIER_DEVIATION_STARS = 2
# Accounts with fewer ratings are too noisy to contribute to the behaviour baseline.
MIN_TRAINING_RATINGS = 5
# Tolerated fraction of normal accounts flagged as suspicious by chance.
FALSE_POSITIVE_RATE = 1e-5
# Minimum surprisal for a behaviour signal to be listed in an account's reasons.
MIN_REASON_SURPRISAL = 2.0

# A burst is coordinated if its deviation from the baseline rating meets both thresholds.
MIN_SHIFT_STARS = 0.5
MIN_SHIFT_STANDARD_ERRORS = 2.0
# Weight of the global mean in a movie's baseline rating, as a pseudo-count of ratings.
GLOBAL_MEAN_WEIGHT = 5


def compute_account_signals(
    ratings: DataFrame, users: DataFrame, bursts: DataFrame | None = None
) -> DataFrame:
    """Return each account's `rating_count`, behaviour signal counts and flags.

    Throughout this module, `bursts` optionally supplies precomputed `rating_bursts` of valid ratings.
    """
    valid = ratings.filter(is_valid()).withColumn(
        "rating_day", utc_date(F.col("timestamp"))
    )
    links = materialize(
        aggregate_by_user_item(ratings, F.count("*").alias("times")), "links"
    )
    repeats = links.groupBy("user_id").agg(F.sum(F.col("times") - 1).alias("repeats"))

    bursts = rating_bursts(valid) if bursts is None else bursts
    burst_days = bursts.groupBy("item_id").agg(
        F.collect_list("rating_day").alias("burst_days")
    )
    item_stats = (
        item_averages(valid)
        .select("item_id", "avg_rating")
        .join(burst_days, "item_id", "left")
    )
    row_count = ratings.count()
    by_item = KeyPartitioner(ratings, "item_id", row_count)
    by_user = KeyPartitioner(ratings, "user_id", row_count)
    dated_ratings = valid.select("user_id", "item_id", "rating", "rating_day")
    rating_flags = by_item.join(dated_ratings, item_stats).select(
        "user_id",
        "rating_day",
        F.array_contains("burst_days", F.col("rating_day")).alias("in_burst"),
        (F.abs(F.col("rating") - F.col("avg_rating")) >= OUTLIER_DEVIATION_STARS).alias(
            "dissents"
        ),
    )
    dated_rating_count = F.when(F.col("rating_day").isNotNull(), F.col("ratings"))
    signal_counts = (
        by_user.deal(rating_flags, "rating_day")
        .groupBy(*by_user.keys, "rating_day")
        .agg(
            F.count("*").alias("ratings"),
            F.count_if("in_burst").alias("bursts"),
            F.count_if("dissents").alias("dissent"),
        )
        .groupBy("user_id")
        .agg(
            F.sum("ratings").alias("rating_count"),
            # Subtract one, since the busiest day trivially has at least one rating.
            F.zeroifnull(F.max(dated_rating_count) - 1).alias("one_day"),
            F.sum("bursts").alias("bursts"),
            F.sum("dissent").alias("dissent"),
        )
    )
    registered = users.select(
        F.col("id").alias("user_id"), F.lit(False).alias("unregistered")
    )
    return (
        signal_counts.join(repeats, "user_id")
        .join(
            _find_lookalike_accounts(links).withColumn("lookalike", F.lit(True)),
            "user_id",
            "left",
        )
        .join(registered.distinct(), "user_id", "left")
        .fillna({"lookalike": False, "unregistered": True})
    )


def _find_lookalike_accounts(links: DataFrame) -> DataFrame:
    """Return the accounts with any lookalike, without enumerating the pairs within a group."""
    members, matches = find_lookalike_groups(links)
    multi_member_groups = (
        count_by(members, "group", "size").filter(F.col("size") > 1).select("group")
    )
    matched_groups = matches.select(
        F.explode(F.array("group_a", "group_b")).alias("group")
    )
    return skew_join(
        members, multi_member_groups.union(matched_groups).distinct(), "group"
    ).select("user_id")


def score_rater_suspicion(
    ratings: DataFrame, users: DataFrame, bursts: DataFrame | None = None
) -> DataFrame:
    """Return each rating account's `surprise` score, `is_suspicious` flag and main `reasons`."""
    signals, baseline = materialize_with_metrics(
        compute_account_signals(ratings, users, bursts),
        "signals",
        **_population_moments(),
    )
    surprisals = {
        signal: _behaviour_surprisal(signal, baseline) for signal in BEHAVIOUR_SIGNALS
    } | {
        flag: F.col(flag).cast("int") * -math.log10(baseline[flag] or 1.0)
        for flag in ACCOUNT_FLAGS
    }
    scored = signals.withColumns(
        {f"{name}_surprise": value for name, value in surprisals.items()}
    )
    reason_conditions = {
        signal: F.col(f"{signal}_surprise") >= MIN_REASON_SURPRISAL
        for signal in BEHAVIOUR_SIGNALS
    }
    reason_conditions |= {flag: F.col(flag) for flag in ACCOUNT_FLAGS}
    total_surprisal = sum(F.col(f"{name}_surprise") for name in surprisals)
    reasons = (F.when(condition, name) for name, condition in reason_conditions.items())
    return scored.select(
        "user_id",
        "rating_count",
        total_surprisal.alias("surprise"),
        (
            F.col("lookalike") | (total_surprisal >= -math.log10(FALSE_POSITIVE_RATE))
        ).alias("is_suspicious"),
        F.concat_ws(",", *reasons).alias("reasons"),
    )


def _population_moments() -> dict[str, Column]:
    """Build the baseline aggregates, weighting accounts equally so heavy raters cannot dominate."""
    eligible_count = F.when(
        F.col("rating_count") >= MIN_TRAINING_RATINGS, F.col("rating_count")
    )
    moments = {"inverse_size": F.avg(1 / eligible_count)}
    for signal in BEHAVIOUR_SIGNALS:
        moments[f"{signal}_rate"] = F.avg(F.col(signal) / eligible_count)
        moments[f"{signal}_variance"] = F.var_pop(F.col(signal) / eligible_count)
    moments |= {flag: F.avg(F.col(flag).cast("int")) for flag in ACCOUNT_FLAGS}
    return {name: F.zeroifnull(moment) for name, moment in moments.items()}


def _behaviour_surprisal(signal: str, baseline: Row) -> Column:
    """Return -log10 of the upper-tail Chernoff bound on a signal count, adjusted for correlation.

    Within-account correlation is estimated from the between-account variance in excess of that of
    independent ratings. The effective sample size of n ratings is n / (1 + (n - 1) * correlation).
    """
    base_rate = min(max(baseline[f"{signal}_rate"], 0.001), 0.999)
    excess_variance = (
        baseline[f"{signal}_variance"] / (base_rate * (1 - base_rate))
        - baseline.inverse_size
    )
    correlation = min(max(excess_variance / (1 - baseline.inverse_size), 0.01), 1.0)

    count = F.col("rating_count")
    observed_rate = F.col(signal) / count
    effective_count = count / (1 + (count - 1) * correlation)
    kl_divergence = observed_rate * F.log10(observed_rate / base_rate) + F.zeroifnull(
        (1 - observed_rate) * F.log10((1 - observed_rate) / (1 - base_rate))
    )
    return F.when(observed_rate > base_rate, effective_count * kl_divergence).otherwise(
        0.0
    )


def detect_coordinated_bursts(
    ratings: DataFrame, bursts: DataFrame | None = None
) -> DataFrame:
    """Return the `rating_bursts` with a significant shift (`push`) from the movie's `usual_rating`.

    That baseline is the movie's mean on all other days, shrunk towards the global mean when it has
    few ratings. A spike of typical ratings, such as after a release, is therefore not reported.
    """
    valid = ratings.filter(is_valid())
    moments = (F.zeroifnull(agg_fn("rating")) for agg_fn in (F.avg, F.stddev_pop))
    global_mean, global_stddev = valid.agg(*moments).first()
    burst_size = F.col("day_count")
    shift = F.col("push")
    baseline_count = F.col("count_rating") - burst_size + GLOBAL_MEAN_WEIGHT
    baseline_sum = (
        F.col("rating_sum")
        - burst_size * F.col("day_avg")
        + GLOBAL_MEAN_WEIGHT * global_mean
    )
    standard_error = global_stddev * F.sqrt(1 / burst_size + 1 / baseline_count)
    return (
        (rating_bursts(valid) if bursts is None else bursts)
        .join(aggregate_ratings(valid, "item_id"), "item_id")
        .withColumn("usual_rating", baseline_sum / baseline_count)
        .withColumn("push", F.col("day_avg") - F.col("usual_rating"))
        .filter(
            F.abs(shift)
            >= F.greatest(
                F.lit(MIN_SHIFT_STARS), MIN_SHIFT_STANDARD_ERRORS * standard_error
            )
        )
        .select("item_id", "rating_day", "day_count", "usual_rating", "push")
    )


def rank_excluding_suspicious_ratings(
    ratings: DataFrame,
    movies: DataFrame,
    suspicious_accounts: DataFrame,
    coordinated_bursts: DataFrame | None = None,
    k: int = 10,
    min_reviews: int = MIN_REVIEWS,
) -> DataFrame:
    """Return each genre's top `k` ranks before and after excluding suspicious ratings.

    Excludes all ratings by `suspicious_accounts`, and ratings in `coordinated_bursts` that deviate
    in the direction of the burst's shift. A movie is included if it is in the top `k` of either
    ranking. Its rank is null in a ranking where it is not in the top `k`.
    """
    excluded = suspicious_accounts.select("user_id", F.lit(True).alias("is_excluded"))
    annotated = skew_join(ratings, excluded, "user_id", "left")
    is_suspicious = F.col("is_excluded")
    if coordinated_bursts is not None:
        dated_ratings = annotated.withColumn("rating_day", utc_date(F.col("timestamp")))
        annotated = skew_join(
            dated_ratings, coordinated_bursts, ["item_id", "rating_day"], "left"
        )
        is_suspicious |= (F.col("rating") - F.col("usual_rating")) * F.col("push") > 0
    trusted_rating = F.when(~is_suspicious.eqNullSafe(True), F.col("rating"))
    averages = (
        annotated.groupBy("item_id")
        .agg(
            F.avg(trusted_rating).alias("avg_rating"),
            F.count(trusted_rating).alias("count_rating"),
            F.avg("rating").alias("former_avg"),
            F.count("rating").alias("former_count"),
        )
        .filter(F.col("former_count") >= min_reviews)
    )
    candidates = materialize(averages.join(item_genres(movies), "item_id"), "entries")
    eligible = candidates.filter(F.col("count_rating") >= min_reviews)
    filtered_ranks = top_k_by_dense_rank(
        eligible, ["genre"], [F.desc("avg_rating")], k, "genre_rank"
    )
    original_ranks = top_k_by_dense_rank(
        candidates, ["genre"], [F.desc("former_avg")], k, "former_rank"
    )
    return (
        filtered_ranks.unionByName(original_ranks, allowMissingColumns=True)
        .groupBy(candidates.columns)
        .agg(*(F.max(rank).alias(rank) for rank in ("genre_rank", "former_rank")))
        .select(
            "genre",
            "genre_rank",
            "item_id",
            "avg_rating",
            "count_rating",
            "former_rank",
            "former_avg",
            (F.col("former_count") - F.col("count_rating")).alias("removed_ratings"),
        )
    )


def run_rater_suspicion_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score and its reasons for every rating account."""
    return score_rater_suspicion(*read_tables(spark, data_dir, "ratings", "users"))


def run_suspicious_raters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save suspicious accounts and bursts, and recompute the genre rankings without them."""
    path = output_dir or new_scratch_path(spark, "suspects")
    ratings, movies, users = read_tables(spark, data_dir, "ratings", "movies", "users")

    def save_moderation_report(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{path}/{name}", mode="overwrite")
        return spark.read.schema(df.schema).parquet(f"{path}/{name}")

    bursts = materialize(rating_bursts(ratings.filter(is_valid())), "bursts")
    scores = score_rater_suspicion(ratings, users, bursts)
    suspicious_accounts = scores.filter("is_suspicious").drop("is_suspicious")
    coordinated_bursts = save_moderation_report(
        "floods", detect_coordinated_bursts(ratings, bursts)
    )
    return rank_excluding_suspicious_ratings(
        ratings,
        movies,
        save_moderation_report("accounts", suspicious_accounts),
        coordinated_bursts,
    )
