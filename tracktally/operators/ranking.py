"""Rankings, shares and running totals that never sort a whole group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    desc_nulls_last,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from tracktally.functions.arithmetic import money_sum, percent
from tracktally.operators.joins import has_hot_key, lookup
from tracktally.sources.scratch import materialize, materialize_for_reuse


def first_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``ranking``.

    Spark applies the limit before the shuffle, so each task writes at most ``n`` rows per group,
    regardless of group size.
    """
    ranked = df.withColumn(
        "ranking", row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return ranked.where(col("ranking") <= n)


def top_n_per_group(
    df: DataFrame, by: Sequence[str], measure: str, n: int, ascending: bool = False
) -> DataFrame:
    """Return rows whose ``ranking`` within their group is at most ``n``, including ties.

    A row's ranking is 1 plus the number of rows strictly ahead of it; null is the lowest value.
    Any number of rows can tie, so only each group's top ``n`` distinct values are ranked and then
    joined back to the rows.
    """
    df = materialize_for_reuse(df)
    if n == 1:
        ranked = df.groupBy(*by).agg(
            best_value(measure, ascending), lit(1).alias("ranking")
        )
    else:
        ranked = _ranked_values(df, by, measure, n, ascending)
    return lookup(df, materialize_for_reuse(ranked), [*by, measure], nulls_match=True)


def best_value(measure: str, ascending: bool) -> Column:
    """Aggregate ``measure`` to its max (min if ``ascending``), keeping its name. Null is lowest."""
    min_value = when(count(measure) == count("*"), F.min(measure))
    return (min_value if ascending else F.max(measure)).alias(measure)


def extreme_sums(
    df: DataFrame, by: Sequence[str], item_col: str, measure: str
) -> DataFrame:
    """Sum ``measure`` per group and item, keeping ``may_be_highest`` and ``may_be_lowest`` rows.

    One shuffle both sums a non-skewed group and finds its extremes, with null as the lowest value.
    A skewed group is summed across tasks instead, and keeps all its sums with both flags set.
    ``df`` is read several times.
    """

    def sum_by_item(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*by, item_col).agg(money_sum(measure).alias(measure))

    is_hot = has_hot_key(df, by)
    value = col(measure)
    window = Window.partitionBy(*by)
    flags = {
        "may_be_highest": value.eqNullSafe(F.max(value).over(window)),
        "may_be_lowest": value.isNull() | (value == F.min(value).over(window)),
    }
    non_skewed = sum_by_item(df.where(~is_hot).repartition(*by)).withColumns(flags)
    skewed = sum_by_item(df.where(is_hot)).withColumns(dict.fromkeys(flags, lit(True)))
    return non_skewed.where(col("may_be_highest") | col("may_be_lowest")).union(skewed)


def _ranked_values(
    df: DataFrame, by: Sequence[str], measure: str, n: int, ascending: bool
) -> DataFrame:
    sort_order = asc_nulls_first(measure) if ascending else desc_nulls_last(measure)
    value_counts = df.groupBy(*by, measure).agg(count("*").alias("_tied"))
    running_count = F.sum("_tied").over(Window.partitionBy(*by).orderBy(sort_order))
    return (
        first_per_group(value_counts, by, [sort_order], n)
        .select(*by, measure, (running_count - col("_tied") + 1).alias("ranking"))
        .where(col("ranking") <= n)
        .withColumn("ranking", col("ranking").cast("int"))
    )


def share_of_total(
    df: DataFrame, by: Sequence[str], measure: str, within: Sequence[str] = ()
) -> DataFrame:
    """Sum ``measure`` per group, and add that sum's ``percent`` of the total.

    The total is computed per ``within`` group if given, and otherwise over all rows.
    """
    sums = materialize(df.groupBy(*within, *by).agg(money_sum(measure).alias(measure)))
    totals = sums.groupBy(*within).agg(F.sum(measure).alias("_total"))
    if within:
        sums = lookup(sums, materialize_for_reuse(totals), within, nulls_match=True)
    else:
        sums = sums.withColumn("_total", totals.scalar())
    return sums.withColumn("percent", percent(measure, "_total")).drop("_total")


def running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    sums: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a cumulative sum column for each entry in ``sums``, per group and in the given order.

    ``order_by`` must have no ties and the summed values no nulls. Rows are range-partitioned; each
    partition is summed independently and then offset by the totals of the preceding partitions.
    """
    # Range bounds come from sampling, so materialize the partitions before reading them twice.
    partitioned = materialize(
        df.repartitionByRange(*by, *order_by).withColumn("_range", spark_partition_id())
    )
    keys = [*by, "_range"]
    offset_window = (
        Window.partitionBy(*by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*keys)
        .agg(*(F.sum(value).alias(name) for name, value in sums.items()))
        .select(*keys, *(F.sum(name).over(offset_window).alias(name) for name in sums))
    )
    local_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: coalesce(name, lit(0)) + F.sum(value).over(local_window)
        for name, value in sums.items()
    }
    with_offsets = lookup(
        partitioned, materialize_for_reuse(offsets), keys, nulls_match=True
    )
    return with_offsets.withColumns(totals).drop("_range")
