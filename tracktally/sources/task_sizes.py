"""Bound the input size of each task so that per-task memory stays constant as tables grow.

By default, Spark gives a task up to 128 MB of file input or 64 MB of shuffle data, and more when a
shuffle has too few partitions. The store's rows hold only a few ids and compress to a few bytes,
so that is many millions of rows per task, whose sorts and hash tables take gigabytes.
"""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tracktally.session import MAX_PARTITIONS, overriding
from tracktally.sources.scratch import materialize
from tracktally.sources.sizes import input_bytes
from tracktally.sources.store import Plan, Source, Store

TASK_BYTES = 8 << 20

# Approximate ratio of shuffle size to Parquet size for the same rows.
_SHUFFLE_GROWTH = 2

# When a size is unknown, Spark reports an estimate larger than any real table.
UNKNOWN_BYTES = 1 << 56

_TASK_LIMITS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


@contextmanager
def bounded_tasks(
    spark: SparkSession, stored_bytes: int, fan_out: int = 1
) -> Iterator[None]:
    """Temporarily configure Spark to split ``stored_bytes`` into tasks of about `TASK_BYTES`.

    The target size is divided by ``fan_out``, the number of output rows per input row. Session
    settings that already specify smaller tasks or more partitions are preserved.
    """
    overrides = {}
    conf = spark.conf
    target_bytes = TASK_BYTES // fan_out
    if stored_bytes > target_bytes:
        overrides = {
            key: min(_parse_bytes(conf.get(key)), target_bytes) for key in _TASK_LIMITS
        }
    if target_bytes < stored_bytes < UNKNOWN_BYTES:
        configured = conf.get(_INITIAL_PARTITIONS, None) or conf.get(
            "spark.sql.shuffle.partitions"
        )
        required = min(stored_bytes * _SHUFFLE_GROWTH // target_bytes, MAX_PARTITIONS)
        overrides[_INITIAL_PARTITIONS] = max(int(configured), required)
    with overriding(spark, overrides):
        yield


def in_bounded_tasks(*tables: str, fan_out: int = 1) -> Callable[[Plan], Plan]:
    """Decorate a report to run in `bounded_tasks`, based on the total size of ``tables``.

    If the tables are too large for a single task, the result is materialized eagerly.
    """

    def decorator(report: Plan) -> Plan:
        @wraps(report)
        def wrapper(spark: SparkSession, source: Source, *args, **kwargs) -> DataFrame:
            store = Store.open(spark, source)
            stored_bytes = sum(input_bytes(store[name]) for name in tables)
            with bounded_tasks(spark, stored_bytes, fan_out):
                result = report(spark, store, *args, **kwargs)
                return (
                    materialize(result)
                    if stored_bytes * fan_out > TASK_BYTES
                    else result
                )

        return wrapper

    return decorator


def _parse_bytes(size: str) -> int:
    """Parse a Spark size string, such as ``64m``, ``1GB`` or ``4096``, into bytes."""
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) << 10 * ["", *"kmgtp"].index(unit)
