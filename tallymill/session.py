"""SparkSession configuration tuned for these jobs.

Results never depend on these settings, so the jobs also run in an externally created session. Skew
join handling does require adaptive query execution (AQE), which is enabled by default.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use a shuffled hash join to avoid a sort when every partition of one side is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Recording a Python call site for every column operation dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each load or iteration reuses a few hundred generated classes; the default cache holds 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The jobs add no session artifacts, so batches can share those generated classes.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("tallymill").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
