"""Point-in-time customer snapshots: features as of a cutoff date and outcomes after it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    datediff,
    greatest,
    lit,
    log,
    log1p,
    to_date,
    try_divide,
    unix_date,
    when,
)

from tracktally.functions.arithmetic import money_sum_or_zero
from tracktally.functions.dates import add_months
from tracktally.sources.store import Store

# Prediction horizon, which is also the length of the holdout period.
HORIZON_MONTHS = 12


def as_of_date(store: Store) -> Column:
    """Return the latest invoice date as a constant, or null if no invoice has a date."""
    epoch_day = (
        store["invoice"].agg(unix_date(to_date(F.max("invoice_date")))).first()[0]
    )
    return date_from_unix_date(lit(epoch_day))


def holdout_cutoff(store: Store) -> Column:
    """Return the last date before the holdout period."""
    return add_months(as_of_date(store), -HORIZON_MONTHS)


def until(purchases: DataFrame, cutoff: Column) -> DataFrame:
    """Return the purchases made on or before the ``cutoff`` date."""
    return purchases.where(to_date("invoice_date") <= cutoff)


def build_customer_snapshot(
    purchases: DataFrame, cutoff: Column, **shares: Column
) -> DataFrame:
    """Return one row per customer with a purchase on or before ``cutoff``.

    Only the outcome columns ``later_invoices`` and ``later_spend`` use data after the cutoff.
    ``shares`` maps extra column names to conditions; each holds the fraction of matching invoices.
    """
    purchase_date = to_date("invoice_date")
    is_observed = purchase_date <= cutoff

    def in_last_months(months: int) -> Column:
        return is_observed & (purchase_date > add_months(cutoff, -months))

    total = when(is_observed, col("total"))
    mean_total = try_divide(F.sum(total).cast("double"), count(total))
    return (
        purchases.groupBy("customer_id")
        .agg(
            datediff(cutoff, F.max(when(is_observed, purchase_date))).alias(
                "recency_days"
            ),
            datediff(cutoff, F.min(purchase_date)).alias("tenure_days"),
            count_if(is_observed).alias("invoices"),
            count_if(in_last_months(12)).alias("last_year_invoices"),
            count_if(in_last_months(3)).alias("last_quarter_invoices"),
            greatest(mean_total, lit(0.0)).alias("avg_amount"),
            money_sum_or_zero(when(in_last_months(12), col("total"))).alias(
                "last_year_spend"
            ),
            count_if(~is_observed).alias("later_invoices"),
            money_sum_or_zero(when(~is_observed, col("total"))).alias("later_spend"),
            *(
                try_divide(count_if(is_observed & cond), count_if(is_observed)).alias(
                    name
                )
                for name, cond in shares.items()
            ),
        )
        .where(col("invoices") > 0)
    )


def build_training_snapshot(purchases: DataFrame, cutoff: Column) -> DataFrame:
    """Build the snapshot one horizon before ``cutoff``, with outcomes observed up to ``cutoff``."""
    return build_customer_snapshot(
        until(purchases, cutoff), add_months(cutoff, -HORIZON_MONTHS)
    )


def behavior_features() -> list[Column]:
    """Return snapshot features for recency, tenure, volume, order value and purchase rate."""
    recency = col("recency_days")
    tenure = col("tenure_days")
    # Smooth by 90 days so a burst of purchases on one day does not inflate the rate.
    daily_rate = col("invoices") / (tenure - recency + 90)
    missed_purchases = daily_rate * recency
    return [
        recency / 365,
        log1p(recency),
        log1p(tenure),
        log("invoices"),
        log1p("last_year_invoices"),
        log1p("last_quarter_invoices"),
        log1p("avg_amount"),
        log(daily_rate * 365),
        log1p(missed_purchases),
    ]
