"""Intermediate tables in the cluster's shared checkpoint folder.

They are written as Parquet rather than cached, so they survive executor loss and downstream
queries are planned with accurate size statistics.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tracktally.sources.folder import Folder, ManagedFolder
from tracktally.sources.sizes import is_broadcastable
from tracktally.sources.split_files import write_split

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_WRITE_OPTIONS = {
    # These tables are mostly ids, for which dictionary encoding costs more than it saves.
    "parquet.enable.dictionary": False,
    # Only the application that writes these tables reads them, so no _SUCCESS marker is needed.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
}

_application_folders: dict[tuple[str, str], str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)

_shuffle_cleanup_lock = threading.Lock()
_saved_settings: WeakKeyDictionary[SparkSession, list[str]] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to the temp directory in local mode only."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def scratch_folder(spark: SparkSession) -> Folder:
    """Return a unique scratch location accessible to all executors.

    It is removed when the enclosing `scratch_scope` exits, or otherwise when the application ends.
    """
    return Folder(spark, _scope.get() or _application_folder(spark)) / uuid.uuid4().hex


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, remove the scratch tables that this thread created within the context.

    DataFrames that read them cannot be used afterwards.
    """
    folder = ManagedFolder(Folder(spark, _application_folder(spark)), "scope")
    token = _scope.set(folder.path)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each query finishes instead of waiting for garbage collection.

    The setting is shared across threads, so the last context to exit restores the original value.
    """
    with _shuffle_cleanup_lock:
        saved_values = _saved_settings.setdefault(spark, [])
        saved_values.append(spark.conf.get(_SHUFFLE_CLEANUP_SETTING))
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        with _shuffle_cleanup_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, saved_values.pop())


def _application_folder(spark: SparkSession) -> str:
    checkpoint_dir = shared_folder(spark)
    key = (spark.sparkContext.applicationId, checkpoint_dir)
    if key not in _application_folders:
        folder = ManagedFolder(Folder(spark, checkpoint_dir), "tracktally")
        folder.remove_at_exit()
        _application_folders[key] = folder.path
    return _application_folders[key]


def output_folder(spark: SparkSession, output_dir: str | None) -> Folder:
    """Return a job's output folder: ``output_dir`` if given, or scratch space for a trial run."""
    return scratch_folder(spark) if output_dir is None else Folder(spark, output_dir)


def materialize(df: DataFrame, split_by: str | None = None) -> DataFrame:
    """Write ``df`` to scratch space and read it back, truncating its lineage.

    If given, the boolean column ``split_by`` partitions the output to enable partition pruning.
    """
    folder = scratch_folder(df.sparkSession)
    if split_by is None:
        return _write_and_read(df, folder)
    write_split(df, folder.path, split_by, **_WRITE_OPTIONS)
    return (
        df.sparkSession.read.schema(df.schema).parquet(folder.path).select(*df.columns)
    )


def materialize_for_reuse(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for repeated reads, unless its inputs are small enough to recompute it."""
    return df if is_broadcastable(df) else materialize(df)


def materialize_and_clean_up(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and remove its intermediate scratch tables."""
    target = scratch_folder(spark)
    with scratch_scope(spark):
        return _write_and_read(build(), target)


def keeps_only_its_result(
    operator: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Decorate an iterative operator to materialize its result and remove intermediate tables."""

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        return materialize_and_clean_up(
            df.sparkSession, lambda: operator(df, *args, **kwargs)
        )

    return wrapper


class IterationCheckpoint:
    """A checkpoint for loop state that keeps only the latest iteration on disk."""

    def __init__(self, spark: SparkSession):
        self._steps = scratch_folder(spark)
        self._latest: ManagedFolder | None = None

    def store(self, build: Callable[[], DataFrame]) -> DataFrame:
        """Checkpoint the result of ``build``.

        Its shuffle files, its scratch tables and the previous checkpoint are then removed.
        """
        previous, self._latest = self._latest, ManagedFolder(self._steps, "step")
        with scratch_scope(self._steps.spark), releasing_shuffles(self._steps.spark):
            checkpoint_df = _write_and_read(build(), self._latest / "rows")
        if previous is not None:
            previous.remove()
        return checkpoint_df


def _write_and_read(df: DataFrame, folder: Folder) -> DataFrame:
    df.write.options(**_WRITE_OPTIONS).parquet(folder.path)
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)
