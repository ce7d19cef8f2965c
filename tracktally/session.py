"""SparkSession creation and configuration tuned for these jobs."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import SparkSession

# Performance tuning only; these settings do not affect job results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when every partition of one side fits this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Iterative and streaming jobs reuse more plans than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Data grows to about 8x its on-disk size in a shuffle, giving partitions of roughly 256 MB.
_STORED_BYTES_PER_PARTITION = 32 << 20

# Above this limit, tracking shuffle blocks costs more than letting larger partitions spill.
MAX_PARTITIONS = 100_000

_settings_lock = threading.Lock()
_saved_settings: WeakKeyDictionary[SparkSession, dict[str, list[str | None]]] = (
    WeakKeyDictionary()
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("tracktally")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def size_shuffles(spark: SparkSession, stored_bytes: int) -> None:
    """Set the shuffle partition count from the on-disk input size, unless already configured."""
    if spark.conf.get(_SHUFFLE_PARTITIONS, None) is None:
        partitions = min(stored_bytes // _STORED_BYTES_PER_PARTITION, MAX_PARTITIONS)
        spark.conf.set(
            _SHUFFLE_PARTITIONS, max(partitions, spark.sparkContext.defaultParallelism)
        )


@contextmanager
def overriding(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override session settings.

    Settings are shared across threads, so the last context to exit restores the original values.
    """
    with _settings_lock:
        saved_values = _saved_settings.setdefault(spark, {})
        for name, value in settings.items():
            saved_values.setdefault(name, []).append(spark.conf.get(name, None))
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _settings_lock:
            for name in settings:
                if (previous_value := saved_values[name].pop()) is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, previous_value)
