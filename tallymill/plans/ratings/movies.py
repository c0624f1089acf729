"""Per-movie statistics and item-item similarity based on current ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    struct,
)

from tallymill.operators.cooccurrence import find_frequent_pairs, compute_set_signatures
from tallymill.operators.joins import skew_join, add_group_aggregates
from tallymill.operators.ranking import get_top_n_per_group
from tallymill.sources.folders import materialize

STARS = range(1, 6)
MIN_FAN_STARS = 4


def summarize_ratings(ratings: DataFrame) -> DataFrame:
    """Compute the count, mean and histogram of each movie's ratings."""
    return ratings.groupBy("movie_id").agg(
        count("*").alias("ratings"),
        avg("stars").alias("mean_stars"),
        *(count_if(col("stars") == stars).alias(f"stars_{stars}") for stars in STARS),
    )


def find_similar_movies(
    ratings: DataFrame, top_n: int, min_common_fans: int
) -> DataFrame:
    """Find the `top_n` most similar movies for each movie.

    `similarity` is the Jaccard index of the two movies' fan sets. Movies with identical fan sets
    are deduplicated before pairing, with the lowest movie ID representing the group.
    """
    fans = materialize(
        ratings.filter(col("stars") >= MIN_FAN_STARS).select(
            col("user_id").alias("group"), col("movie_id").alias("item")
        )
    )
    signatures = add_group_aggregates(
        compute_set_signatures(fans, "item", "group"),
        ["signature"],
        first=F.min("item"),
    )
    movies = materialize(signatures.select("item", "first", "signature.size"))
    representatives = movies.filter(col("item") == col("first"))
    pairs = find_frequent_pairs(
        materialize(skew_join(fans, representatives, ["item"], "left_semi")),
        min_common_fans,
    )

    directed_pairs = [
        struct(col(a).alias("own"), col(b).alias("first")) for a, b in ("ab", "ba")
    ]
    common_fans = col("shared")
    similarities = pairs.select(
        inline(array(*directed_pairs)),
        common_fans.alias("common_fans"),
        (common_fans / (col("a_groups") + col("b_groups") - common_fans)).alias(
            "similarity"
        ),
    )
    self_pairs = representatives.filter(col("size") >= min_common_fans).select(
        "*", lit(1.0)
    )
    similarities = similarities.union(self_pairs)

    def get_most_similar(
        df: DataFrame, key: str, tiebreaker: str, limit: int
    ) -> DataFrame:
        return get_top_n_per_group(df, [key], [desc("similarity"), tiebreaker], limit)

    # Keep one extra candidate at each step, since self-matches are only removed at the end.
    group_members = get_top_n_per_group(movies, ["first"], ["item"], top_n + 1)
    group_members = group_members.select("first", col("item").alias("other_movie_id"))
    group_candidates = skew_join(
        get_most_similar(similarities, "own", "first", top_n + 1),
        group_members,
        ["first"],
    )
    group_candidates = get_most_similar(
        group_candidates, "own", "other_movie_id", top_n + 1
    )
    movie_candidates = skew_join(
        movies.select("item", "first").toDF("movie_id", "own"),
        group_candidates,
        ["own"],
    )
    movie_candidates = movie_candidates.filter(col("movie_id") != col("other_movie_id"))
    top_matches = get_most_similar(
        movie_candidates, "movie_id", "other_movie_id", top_n
    )
    return top_matches.select(
        "movie_id", "position", "other_movie_id", "common_fans", "similarity"
    )
