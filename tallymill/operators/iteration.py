"""Checkpointed iteration that keeps the query plan, lineage and scratch space bounded."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallymill.sources.files import write_table
from tallymill.sources.folders import discard, create_scratch_folder


class IterationCheckpointer:
    """Checkpoints loop state to scratch space, keeping only the latest checkpoint."""

    def __init__(self):
        self._folder: str | None = None

    def store(self, state: DataFrame) -> DataFrame:
        """Write `state` and return the checkpoint. The previous one can no longer be read."""
        spark = state.sparkSession
        previous_folder = self._folder
        self._folder = create_scratch_folder(spark)
        checkpoint = write_table(state, f"{self._folder}/rows")
        if previous_folder:
            discard(spark, previous_folder)
        return checkpoint


def iterate(
    state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    iterations: int,
    store_every: int = 5,
) -> DataFrame:
    """Apply `step` to the state `iterations` times. `step` must read its input only once.

    The steps between two checkpoints run as one query, so a table that they all join is shuffled
    only once. If an executor is lost, at most those steps are recomputed.
    """
    checkpointer = IterationCheckpointer()
    for i in range(iterations):
        state = step(checkpointer.store(state) if i and i % store_every == 0 else state)
    return state
