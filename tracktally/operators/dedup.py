"""Deduplication and cascading deletes."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from tracktally.operators.joins import lookup


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``. Null keys compare equal.

    Uses an aggregation rather than a window, so a hot key is reduced to one row per task before
    the shuffle. ``aggregates`` are computed over each whole group and added as named columns.
    """
    return _deduplicate(df, keys, order_by, F.min, **aggregates)


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Like `keep_first`, but keep the last row by ``order_by``."""
    return _deduplicate(df, keys, order_by, F.max)


def _deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[..., Column],
    **aggregates: Column,
) -> DataFrame:
    value_cols = [
        *order_by,
        *(name for name in df.columns if name not in (*keys, *order_by)),
    ]
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    if len(value_cols) == 1:
        # A single column can use hash aggregation; a struct requires sort aggregation.
        deduped = df.groupBy(*keys).agg(
            agg_func(value_cols[0]).alias(value_cols[0]), *agg_exprs
        )
    else:
        deduped = df.groupBy(*keys).agg(
            agg_func(struct(*value_cols)).alias("_row"), *agg_exprs
        )
        deduped = deduped.select(*keys, "_row.*", *aggregates)
    return deduped.select(*df.columns, *aggregates)


def cascade_delete(
    child_df: DataFrame, deleted_parents: DataFrame, join_key: str
) -> DataFrame:
    """Drop child rows that reference deleted parents. Pre-existing orphan rows are kept."""
    return lookup(child_df, deleted_parents.select(join_key), join_key, "left_anti")
