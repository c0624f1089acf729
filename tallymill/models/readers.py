"""Segment bookstore customers by the genre distribution of their purchases."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, array, col, lit, transform, zeroifnull

from tallymill.operators.summaries import pivot_sums
from tallymill.plans.bookstore.joins import join_books, join_customers
from tallymill.sources.folders import materialize

MIN_PURCHASES = 5
# k-means converges to a local optimum, so keep the best of several initializations.
_NUM_INITIALIZATIONS = 3


def build_genre_profiles(
    customers: DataFrame, purchases: DataFrame, books: DataFrame
) -> DataFrame:
    """Build a `features` vector of genre shares per customer with enough known-genre purchases."""
    counts = (
        join_books(purchases, books.dropna(subset=["genre"]))
        .groupBy("customer_id", "genre")
        .count()
    )
    matched = materialize(
        join_customers(counts, customers).select("cust_id", "genre", "count")
    )
    pivoted = pivot_sums(matched, "cust_id", "genre", ["count"])
    genre_counts = array(*map(zeroifnull, pivoted.columns[1:])).cast("array<bigint>")
    total = aggregate(
        "per_genre", lit(0).cast("bigint"), lambda acc, count: acc + count
    )
    shares = transform("per_genre", lambda count: count / col("purchases"))
    return (
        pivoted.select("cust_id", genre_counts.alias("per_genre"))
        .withColumn("purchases", total)
        .filter(col("purchases") >= MIN_PURCHASES)
        .select("cust_id", "purchases", array_to_vector(shares).alias("features"))
    )


def segment(profiles: DataFrame, num_segments: int) -> DataFrame:
    """Cluster profiles with k-means, replacing `features` with a zero-based `segment` id."""
    profiles = materialize(profiles)
    if profiles.isEmpty():
        return profiles.withColumn("segment", lit(0)).drop("features")
    # The block solver fails when there are fewer distinct profiles than segments.
    estimator = KMeans(k=num_segments, tol=1e-2, solver="row", predictionCol="segment")
    models = (
        estimator.setSeed(seed).fit(profiles) for seed in range(_NUM_INITIALIZATIONS)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(profiles).drop("features")
