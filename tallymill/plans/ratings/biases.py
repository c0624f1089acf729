"""Baseline rating model: global mean + movie bias + user bias."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from tallymill.operators.iteration import iterate
from tallymill.operators.joins import skew_join
from tallymill.sources.folders import materialize

# Regularization: shrinks each bias toward 0, as if it had this many extra ratings at the mean.
SHRINKAGE = 10


@dataclass(frozen=True)
class BiasModel:
    """Movie and user biases, fitted alternately to each other's residuals."""

    ratings: DataFrame
    mean: float
    shrinkage: float

    @classmethod
    def of(cls, ratings: DataFrame, shrinkage: float = SHRINKAGE) -> "BiasModel":
        """Create a model from `ratings`, which should be materialized as every fit rereads it."""
        return cls(ratings, ratings.agg(avg("stars")).first()[0] or 0.0, shrinkage)

    def movie_biases(self, iterations: int) -> DataFrame:
        """Compute each movie's `bias` and `ratings` count, with user biases initialized to 0."""

        def update_movie_biases(movie_bias_df: DataFrame) -> DataFrame:
            user_bias_df = self.user_biases(movie_bias_df)
            return self._fit(
                skew_join(self.ratings, user_bias_df, ["user_id"]), "movie_id"
            )

        initial_bias_df = self._fit(
            self.ratings.withColumn("bias", lit(0.0)), "movie_id"
        )
        return iterate(
            initial_bias_df, update_movie_biases, iterations - 1, store_every=3
        )

    def user_biases(self, movie_bias_df: DataFrame) -> DataFrame:
        """Compute each user's `bias` and `ratings` count, given the movie biases."""
        return self._fit(
            skew_join(self.ratings, movie_bias_df, ["movie_id"]), "user_id"
        )

    def _fit(self, ratings_with_bias: DataFrame, key: str) -> DataFrame:
        residual_sum = F.sum(col("stars") - self.mean - col("bias"))
        return ratings_with_bias.groupBy(key).agg(
            count("*").alias("ratings"),
            (residual_sum / (count("*") + self.shrinkage)).alias("bias"),
        )


def compute_bias_adjusted_scores(ratings: DataFrame, iterations: int) -> DataFrame:
    """Compute each movie's predicted rating for a user with zero bias."""
    model = BiasModel.of(materialize(ratings.select("user_id", "movie_id", "stars")))
    score = (model.mean + col("bias")).alias("score")
    return model.movie_biases(iterations).select("movie_id", "ratings", score)
