"""Recommend movies by grouping users with similar preferences.

Fits a mixture model to the likes: each group has its own probability distribution over movies.
Each user is assigned to their most likely group and receives its top-ranked movies. This avoids
pairwise movie comparisons and a user-movie cross join, so cost is linear in the number of ratings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count,
    exp,
    lit,
    log,
    posexplode,
)

from tallymill.models.factors import hash_to_unit_interval
from tallymill.operators.iteration import IterationCheckpointer
from tallymill.operators.joins import skew_join
from tallymill.operators.ordered import add_running_totals
from tallymill.operators.ranking import get_top_n_per_group
from tallymill.operators.rows import repeat_rows
from tallymill.plans.ratings.movies import MIN_FAN_STARS


def recommend(
    training: DataFrame,
    top_n: int,
    num_groups: int = 12,
    iterations: int = 8,
    popularity_weight: float = 0.3,
) -> DataFrame:
    """Return each user's `top_n` highest-scoring unrated movies, or all if there are fewer.

    Users are clustered into `num_groups` groups. `score` is a weighted average of the movie's share
    of likes in the user's group and its share of all likes. `popularity_weight` is the weight of
    the global share, which smooths the scores of small groups.
    """
    likes = training.withColumn("liked", (col("stars") >= MIN_FAN_STARS).cast("int"))
    initial_weights = array(
        *(hash_to_unit_interval("user_id", group) ** 4 for group in range(num_groups))
    )
    weighted_likes = likes.withColumn("weights", initial_weights)
    checkpointer = IterationCheckpointer()
    for _ in range(iterations):
        group_sums = array(
            *(
                F.sum(col("liked") * col("weights")[group])
                for group in range(num_groups)
            )
        )
        # A pseudo-count of 0.5 keeps movies with no likes in every group's ranking.
        smoothed_likes = (F.sum("liked") + 0.5).alias("fans")
        like_counts = checkpointer.store(
            weighted_likes.groupBy("movie_id").agg(
                group_sums.alias("likes"), smoothed_likes
            )
        )
        movie_shares = _shares(like_counts, num_groups, popularity_weight)
        memberships = _compute_group_memberships(
            skew_join(likes, movie_shares, ["movie_id"]), num_groups
        )
        weighted_likes = skew_join(likes, memberships, ["user_id"])

    weights = col("weights")
    # Take `rated + top_n` candidates per user so enough remain after excluding rated movies.
    candidate_limits = memberships.select(
        "user_id",
        (array_position(weights, array_max(weights)) - 1).alias("group"),
        (col("rated") + top_n).alias("depth"),
    )
    candidates = skew_join(
        repeat_rows(candidate_limits, "depth", index="place"),
        _rank_movies_by_group(movie_shares),
        ["group", "place"],
    )
    unrated = candidates.join(training, ["user_id", "movie_id"], "left_anti")
    top_movies = get_top_n_per_group(unrated, ["user_id"], ["place"], top_n)
    return top_movies.select("user_id", "position", "movie_id", "score")


def _shares(
    like_counts: DataFrame, num_groups: int, popularity_weight: float
) -> DataFrame:
    """Compute each movie's `shares` of likes per group, blended with its global popularity."""
    group_sums = (F.sum(col("likes")[group]) for group in range(num_groups))
    total_likes, *group_totals = (
        total or 1.0 for total in like_counts.agg(F.sum("fans"), *group_sums).first()
    )
    popularity_term = popularity_weight * col("fans") / total_likes
    group_weight = 1 - popularity_weight
    shares = (
        group_weight * col("likes")[i] / total + popularity_term
        for i, total in enumerate(group_totals)
    )
    return like_counts.select("movie_id", array(*shares).alias("shares"))


def _compute_group_memberships(likes: DataFrame, num_groups: int) -> DataFrame:
    """Compute each user's rating count (`rated`) and group membership probabilities (`weights`)."""
    log_likelihoods = array(
        *(F.sum(col("liked") * log(col("shares")[i])) for i in range(num_groups))
    )

    def relative_likelihood(group: int) -> Column:
        return exp(col("fits")[group] - array_max("fits"))

    return (
        likes.groupBy("user_id")
        .agg(log_likelihoods.alias("fits"), count("*").alias("rated"))
        .withColumn("total", sum(map(relative_likelihood, range(num_groups))))
        .select(
            "user_id",
            "rated",
            array(
                *(relative_likelihood(i) / col("total") for i in range(num_groups))
            ).alias("weights"),
        )
    )


def _rank_movies_by_group(movie_shares: DataFrame) -> DataFrame:
    """Return each movie's `score` and rank (`place`) within each `group`."""
    scored = movie_shares.select(
        "movie_id", posexplode("shares").alias("group", "score")
    )
    ranked = add_running_totals(
        scored.withColumn("order", -col("score")),
        ["group", "order", "movie_id"],
        place=lit(1),
    )
    return ranked.withColumn(
        "place", col("place") - col("group").cast("bigint") * movie_shares.count()
    )
