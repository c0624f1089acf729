"""Directory and small-file utilities for any Hadoop-compatible file system."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, closing, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallymill.sources.files import write_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_owned_folders: set[str] = set()
_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def publish(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file by writing a temporary file and renaming it."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}")
    with closing(file_system.create(temp_path)) as stream:
        stream.write(text.encode())
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(f"Another writer has created {path}.")


def text_of(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def create_folder(spark: SparkSession, path: str) -> str:
    """Create a directory that `discard` is allowed to delete. Fail if the path already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    file_system.mkdirs(hadoop_path)
    _owned_folders.add(path)
    return path


def discard(spark: SparkSession, path: str) -> None:
    """Delete a directory if this application created it with `create_folder`; otherwise a no-op."""
    if path in _owned_folders:
        _owned_folders.remove(path)
        file_system, hadoop_path = _resolve_hadoop_path(spark, path)
        file_system.cancelDeleteOnExit(hadoop_path)
        file_system.delete(hadoop_path, True)


def list_matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """List the names of the files and directories that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().getName()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallymill-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch directory under the cluster's checkpoint directory.

    It is deleted when the enclosing `scratch_scope` exits, or at application exit if there is none.
    """
    scratch_dir = create_folder(
        spark, f"{_get_checkpoint_dir(spark)}/tallymill-{uuid.uuid4().hex}"
    )
    file_system, hadoop_path = _resolve_hadoop_path(spark, scratch_dir)
    file_system.deleteOnExit(hadoop_path)
    if (scope := _scope.get()) is not None:
        scope.callback(discard, spark, scratch_dir)
    return scratch_dir


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories and tables this thread created within the block."""
    with ExitStack() as scope:
        token = _scope.set(scope)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once by writing it to a scratch table and reading it back.

    Unlike caching, this truncates the lineage, survives executor loss, and gives the optimizer
    accurate size statistics for downstream operations.
    """
    return write_table(rows, f"{create_scratch_folder(rows.sparkSession)}/rows")
