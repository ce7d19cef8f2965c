"""Purchase timelines, lapses and churn rates.

A purchase's *deadline* is its date plus an inactivity gap in months. A *lapse* occurs when the
deadline is strictly before the next purchase or, if there is none, the latest date in the data.
Only the first lapse counts as churn, and reactivation does not reverse it.

Purchases are pre-aggregated by day, or by a longer period, before any window function runs. This
limits skew: even the busiest account contributes at most one row per calendar day to a task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    lead,
    month,
    product,
    sequence,
    struct,
    to_date,
    when,
)

from tracktally.functions.arithmetic import percent
from tracktally.functions.dates import add_months
from tracktally.operators.joins import lookup
from tracktally.sources.scratch import materialize_for_reuse


def latest_date(df: DataFrame, time_col: str) -> Column:
    """Return the latest calendar date in ``df`` as a scalar subquery."""
    return df.agg(to_date(F.max(time_col))).scalar()


def purchase_days(
    df: DataFrame, entity_col: str, time_col: str, *aggregates: Column
) -> DataFrame:
    """Aggregate purchases to one row per entity and ``purchase_date``.

    Adds the ``purchases`` count, any ``aggregates``, ``next_purchase_date`` and ``first_date``.
    """
    entity_window = Window.partitionBy(entity_col).orderBy("purchase_date")
    return (
        _with_purchase_date(df, entity_col, time_col)
        .groupBy(entity_col, "purchase_date")
        .agg(count("*").alias("purchases"), *aggregates)
        .withColumn("next_purchase_date", lead("purchase_date").over(entity_window))
        .withColumn("first_date", F.min("purchase_date").over(entity_window))
    )


def purchase_timeline(
    df: DataFrame, entity_col: str, time_col: str, tiebreak: str, gap_months: int
) -> DataFrame:
    """Return each purchase with its date, next and first dates, deadline and the data's last date.

    Only a day's last purchase, ordered by ``time_col`` then ``tiebreak``, has a later next date.
    """
    purchases = _with_purchase_date(
        df.select(tiebreak, entity_col, time_col), entity_col, time_col
    )
    last_of_day = F.max(struct(time_col, tiebreak))[tiebreak].alias("_last_of_day")
    daily_purchases = purchase_days(df, entity_col, time_col, last_of_day)
    is_last = col(tiebreak) == col("_last_of_day")
    next_date = when(is_last, col("next_purchase_date")).otherwise(col("purchase_date"))
    return lookup(purchases, daily_purchases, [entity_col, "purchase_date"]).select(
        tiebreak,
        entity_col,
        "purchase_date",
        next_date.alias("next_purchase_date"),
        add_months("purchase_date", gap_months).alias("churn_threshold"),
        "first_date",
        latest_date(df, time_col).alias("table_last_purchase"),
    )


def first_churn(
    df: DataFrame,
    entity_col: str,
    time_col: str,
    gap_months: int,
    by: Sequence[str] = (),
    tiebreak: str | None = None,
) -> DataFrame:
    """Return each entity's ``first_date``, ``first_churn_date`` and ``return_date``.

    The churn date is null without a lapse, and the return date without a purchase after it. With
    ``by``, there is one row per entity and group, and a lapse is attributed to the group of the
    preceding purchase; ``tiebreak`` then orders purchases with the same timestamp.

    Purchases are bucketed into periods of ``gap_months``. A deadline never falls in the same period
    as its purchase, so only the first and last purchase of each period are needed.
    """
    if gap_months < 1:
        raise ValueError(f"the gap must be at least one month, got {gap_months}")
    period = floor((F.year(time_col) * 12 + month(time_col)) / gap_months)
    last_purchase = (
        F.max(struct(time_col, tiebreak))
        if tiebreak
        else struct(F.max(time_col).alias(time_col))
    )
    periods = (
        _with_purchase_date(df, entity_col, time_col)
        .groupBy(entity_col, period.alias("period"), *by)
        .agg(F.min("purchase_date").alias("opening"), last_purchase.alias("closing"))
    )

    latest_first = Window.partitionBy(entity_col).orderBy(desc("closing"))
    future_window = latest_first.rowsBetween(Window.unboundedPreceding, -1)
    full_window = latest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    periods = periods.withColumns(
        {
            "deadline": add_months(to_date(col("closing")[time_col]), gap_months),
            "next_date": F.min("opening").over(future_window),
            "first_date": F.min("opening").over(full_window),
            "as_of": latest_date(df, time_col),
        }
    )
    is_lapsed = col("deadline") < coalesce("next_date", "as_of")
    return periods.groupBy(entity_col, *by, "first_date").agg(
        F.min(when(is_lapsed, col("deadline"))).alias("first_churn_date"),
        F.min(when(is_lapsed, col("next_date"))).alias("return_date"),
    )


def _with_purchase_date(df: DataFrame, entity_col: str, time_col: str) -> DataFrame:
    is_valid = col(entity_col).isNotNull() & col(time_col).isNotNull()
    return df.where(is_valid).withColumn("purchase_date", to_date(time_col))


def active_base(
    customers: DataFrame, years: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count active (as of 1 January), new and churned customers per ``year`` in ``years``.

    ``customers`` is the output of `first_churn`. It is aggregated by first year and churn year
    before the year ranges are exploded, so later work does not grow with the number of customers.
    """
    spans = customers.groupBy(
        *by,
        F.year("first_date").alias("joined"),
        F.year("first_churn_date").alias("left"),
    ).agg(count("*").alias("members"))
    last_year = coalesce("left", years.agg(F.max("year")).scalar())
    spans = spans.withColumn("years", sequence("joined", last_year))

    def count_customers_if(condition: Column) -> Column:
        return F.sum(when(condition, col("members")).otherwise(0))

    year = col("year")
    return (
        spans.withColumn("year", explode("years"))
        .groupBy("year", *by)
        .agg(
            count_customers_if(year > col("joined")).alias("active_customers"),
            count_customers_if(year == col("joined")).alias("new_customers"),
            count_customers_if(year == col("left")).alias("churned_customers"),
        )
        .join(years, "year", "left_semi")
    )


def churn_rate(
    base: DataFrame, by: Sequence[str] = (), keep_zero: bool = False
) -> DataFrame:
    """Return first-time churn as a percentage of active customers, skipping years with none."""
    eligible_years = base.where(col("active_customers") > 0)
    if not keep_zero:
        eligible_years = eligible_years.where(col("churned_customers") > 0)
    return eligible_years.select(
        "year",
        *by,
        percent("churned_customers", "active_customers").alias("churn_rate"),
    )


def inactive_entities(last_seen: DataFrame, time_col: str, months: int) -> DataFrame:
    """Given one row per entity, keep those last seen over ``months`` before the latest activity."""
    last_seen = materialize_for_reuse(last_seen)
    return last_seen.where(
        add_months(time_col, months) < last_seen.agg(F.max(time_col)).scalar()
    )


def survival_curve(
    df: DataFrame, by: Sequence[str], duration_col: str, event: Column
) -> DataFrame:
    """Compute the Kaplan-Meier survival estimate per group at each duration with an event.

    Rows where ``event`` is false are right-censored at their duration. The window functions run
    over distinct durations rather than input rows.
    """
    counts = df.groupBy(*by, duration_col).agg(
        count("*").alias("_leaving"), count_if(event).alias("churned")
    )
    window = Window.partitionBy(*by)
    conditional_survival = 1 - col("churned") / col("at_risk")
    return (
        counts.withColumn(
            "at_risk", F.sum("_leaving").over(window.orderBy(desc(duration_col)))
        )
        .where(col("churned") > 0)
        .withColumn(
            "survival", product(conditional_survival).over(window.orderBy(duration_col))
        )
        .select(*by, duration_col, "at_risk", "churned", "survival")
    )
