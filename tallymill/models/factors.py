"""Matrix factorisation by alternating least squares (ALS), using joins and aggregations.

Each id's normal equations are sums over its ratings, so Spark partially aggregates them before the
shuffle. This handles skew: a movie with a third of all ratings still gets a single factor vector
fitted to all of them.
"""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, pmod, xxhash64

from tallymill.operators.iteration import IterationCheckpointer
from tallymill.operators.joins import skew_join


def hash_to_unit_interval(key: str, seed: int) -> Column:
    """Hash the `key` column and `seed` to a deterministic pseudorandom value in [0, 1)."""
    return pmod(xxhash64(key, lit(seed)), lit(1 << 20)) / (1 << 20)


def factorise(
    entries: DataFrame, rank: int, iterations: int, reg_param: float
) -> tuple[DataFrame, DataFrame]:
    """Return user and movie `factors` whose dot products approximate the matrix entries.

    `entries` is a materialized DataFrame of `user_id`, `movie_id` and `value`. `reg_param` is the
    L2 regularization strength, applied per entry.
    """
    initial_factors = array(
        *(hash_to_unit_interval("movie_id", i) - 0.5 for i in range(rank))
    )
    movie_factors, checkpointer = (
        entries.select("movie_id").distinct().withColumn("factors", initial_factors),
        IterationCheckpointer(),
    )

    def solve_user_factors(movie_factors: DataFrame) -> DataFrame:
        return _solve_least_squares(
            skew_join(entries, movie_factors, ["movie_id"]), "user_id", rank, reg_param
        )

    for _ in range(iterations):
        with_user_factors = skew_join(
            entries, solve_user_factors(movie_factors), ["user_id"]
        )
        movie_factors = checkpointer.store(
            _solve_least_squares(with_user_factors, "movie_id", rank, reg_param)
        )
    return solve_user_factors(movie_factors), movie_factors


def _solve_least_squares(
    entries: DataFrame, key: str, rank: int, reg_param: float
) -> DataFrame:
    """Solve the normal equations for each key's `factors`, with the other side's factors fixed."""
    terms = [*(col("factors")[i] for i in range(rank)), col("value")]
    upper_indices = list(combinations_with_replacement(range(rank + 1), 2))[:-1]

    def element(row: int, column: int) -> Column:
        return col(f"m_{row}_{column}")

    system = entries.groupBy(key).agg(
        *(
            F.sum(terms[r] * terms[c] + reg_param * (r == c)).alias(f"m_{r}_{c}")
            for r, c in upper_indices
        )
    )
    # Regularization makes the matrix positive definite, so Gaussian elimination needs no pivoting.
    for p in range(rank - 1):
        row_updates = {
            f"m_{r}_{c}": element(r, c) - element(p, r) * element(p, c) / element(p, p)
            for r, c in upper_indices
            if r > p
        }
        system = system.withColumns(row_updates)
    for r in reversed(range(rank)):
        solved_sum = sum(element(r, c) * col(f"x_{c}") for c in range(r + 1, rank))
        system = system.withColumn(
            f"x_{r}", (element(r, rank) - solved_sum) / element(r, r)
        )
    return system.select(key, array(*(f"x_{r}" for r in range(rank))).alias("factors"))
