"""Predict star ratings with a model trained on current ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, struct, zeroifnull

from tallymill.models.factors import factorise
from tallymill.operators.joins import skew_join, add_group_aggregates
from tallymill.plans.ratings.biases import BiasModel
from tallymill.plans.ratings.movies import STARS
from tallymill.sources.folders import materialize

MIN_RATINGS_FOR_HOLDOUT = 5

_BIAS_SHRINKAGE = 5
_BIAS_ITERATIONS = 2


def split_leave_last_out(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return training and test sets, holding out the latest rating of users with enough ratings."""
    sort_key = struct("rated_at", "movie_id")
    with_user_stats = add_group_aggregates(
        materialize(ratings), ["user_id"], rated=count("*"), latest=F.max(sort_key)
    )
    is_held_out = (col("rated") >= MIN_RATINGS_FOR_HOLDOUT) & (
        sort_key == col("latest")
    )
    split = materialize(
        with_user_stats.select(
            "user_id", "movie_id", "stars", is_held_out.alias("held_out")
        )
    )
    return split.filter("NOT held_out").drop("held_out"), split.filter("held_out").drop(
        "held_out"
    )


def predict_stars(
    training: DataFrame,
    pairs: DataFrame,
    rank: int = 4,
    iterations: int = 8,
    reg_param: float = 0.1,
) -> DataFrame:
    """Add a `predicted` star rating to each (`user_id`, `movie_id`) pair.

    Fits movie and user biases, then factorises the residuals into `rank` latent factors. Missing
    biases and factors for cold-start users or movies contribute zero, treating them as average.
    """
    model = BiasModel.of(training, _BIAS_SHRINKAGE)
    movie_biases = materialize(model.movie_biases(_BIAS_ITERATIONS))
    user_biases = materialize(model.user_biases(movie_biases))

    def join_params(
        df: DataFrame, users: DataFrame, movies: DataFrame, column: str
    ) -> DataFrame:
        for entity, params in ("user", users), ("movie", movies):
            lookup = params.select(
                f"{entity}_id", col(column).alias(f"{entity}_{column}")
            )
            df = skew_join(df, lookup, [f"{entity}_id"], "left")
        return df

    baseline = model.mean + zeroifnull("movie_bias") + zeroifnull("user_bias")
    residuals = join_params(training, user_biases, movie_biases, "bias").select(
        "user_id", "movie_id", (col("stars") - baseline).alias("value")
    )
    factors = factorise(materialize(residuals), rank, iterations, reg_param)
    scored = join_params(
        join_params(pairs, user_biases, movie_biases, "bias"), *factors, "factors"
    )
    dot_product = sum(
        col("user_factors")[i] * col("movie_factors")[i] for i in range(rank)
    )
    predicted = baseline + zeroifnull(dot_product)
    clamped = least(greatest(predicted, lit(min(STARS))), lit(max(STARS)))
    return scored.select(*pairs.columns, clamped.alias("predicted"))
